SELECT 2024 - released_year AS app_age, count(*) AS app_count, avg(min_installs) AS avg_installs
FROM archive_apps WHERE released_year BETWEEN 2008 AND 2024 GROUP BY released_year
