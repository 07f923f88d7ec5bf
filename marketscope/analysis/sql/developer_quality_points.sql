SELECT developer, count(*) AS app_count, avg(score) FILTER (score > 0) AS avg_score,
       coalesce(sum(min_installs), 0)::BIGINT AS total_installs
FROM _archive WHERE developer IS NOT NULL GROUP BY developer
