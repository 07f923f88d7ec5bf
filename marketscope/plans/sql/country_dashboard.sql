SELECT *, row_number() OVER (ORDER BY total_installs DESC, country)::INTEGER AS installs_rank,
       row_number() OVER (ORDER BY avg_score DESC, country)::INTEGER AS score_rank,
       row_number() OVER (ORDER BY row_count DESC, country) = 1 AS is_top_country,
       (SELECT count(*) FROM app_country_stats) AS total_rows,
       (SELECT count(DISTINCT app_id) FROM app_country_stats) AS total_apps
FROM (
    SELECT country, coalesce(country_name, country) AS country_name, count(*) AS row_count,
           count(DISTINCT app_id) AS app_count, avg(nullif(score, 'NaN'::DOUBLE)) AS avg_score,
           coalesce(sum(min_installs), 0)::BIGINT AS total_installs
    FROM app_country_stats LEFT JOIN markets USING (country) GROUP BY ALL
)
