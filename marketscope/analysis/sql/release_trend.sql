WITH years AS (
    SELECT released_year, count(*) AS app_count, avg(score) AS avg_score, avg(free::INTEGER) AS free_share,
           avg(contains_ads::INTEGER) AS ads_share, avg(in_app_purchases::INTEGER) AS iap_share,
           median(min_installs::DOUBLE) AS median_installs
    FROM _archive WHERE released_year BETWEEN 2009 AND 2022 GROUP BY released_year
)
SELECT *, coalesce(released_year = (SELECT released_year FROM years WHERE released_year BETWEEN 2010 AND 2021
                                    ORDER BY app_count DESC, released_year LIMIT 1), false) AS is_peak
FROM years
