-- Figures per developer name in the archive.
SELECT developer, count(*) AS app_count, avg(score) FILTER (score > 0) AS avg_score,
       avg(min_installs) AS avg_installs, coalesce(sum(reviews), 0)::BIGINT AS total_reviews
FROM _archive WHERE developer IS NOT NULL
GROUP BY developer
