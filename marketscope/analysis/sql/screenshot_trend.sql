SELECT *, nullif(regr_slope(avg_installs, len_screenshots) OVER (), 'NaN'::DOUBLE) AS slope,
       nullif(regr_intercept(avg_installs, len_screenshots) OVER (), 'NaN'::DOUBLE) AS intercept,
       nullif(corr(avg_installs, len_screenshots) OVER (), 'NaN'::DOUBLE) AS r
FROM (
    SELECT len_screenshots, count(*) AS app_count, avg(min_installs) AS avg_installs
    FROM archive_apps WHERE len_screenshots IS NOT NULL AND min_installs IS NOT NULL GROUP BY len_screenshots
)
