WITH days AS (
    FROM (FROM app_country_stats
          QUALIFY row_number() OVER (PARTITION BY app_id, country, scrape_date ORDER BY id DESC) = 1)
    WHERE ratings > 0
), spans AS (
    SELECT app_id, country, count(*) AS day_count, min(scrape_date) AS first_date, max(scrape_date) AS last_date
    FROM days GROUP BY ALL HAVING day_count >= 2
)
SELECT s.app_id, s.country, title, genre, day_count, first_date, last_date,
       (z.ratings - a.ratings) / (last_date - first_date) AS ratings_per_day,
       ratings_per_day / a.ratings AS daily_growth, z.min_installs - a.min_installs AS installs_change,
       CASE WHEN a.score > 0 AND z.score > 0 THEN nullif(z.score - a.score, 'NaN'::DOUBLE) END AS score_change,
       row_number() OVER (PARTITION BY s.country ORDER BY ratings_per_day DESC, s.app_id) AS rank
FROM spans s
JOIN days a ON (a.app_id, a.country, a.scrape_date) = (s.app_id, s.country, first_date)
JOIN days z ON (z.app_id, z.country, z.scrape_date) = (s.app_id, s.country, last_date)
LEFT JOIN apps ON apps.app_id = s.app_id
