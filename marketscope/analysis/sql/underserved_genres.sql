SELECT *, avg_score < 3.8 AND avg_installs >= median(avg_installs) OVER () AS underserved,
       avg_installs / sqrt(app_count) AS niche_ratio,
       row_number() OVER (ORDER BY niche_ratio DESC, genre)::INTEGER AS niche_rank
FROM (
    SELECT genre, count(*) AS app_count, avg(score) AS avg_score, median(score) AS median_score,
           sum(min_installs)::BIGINT AS total_installs, avg(min_installs) AS avg_installs,
           100 * avg((score < 3)::INTEGER) AS pct_under_3
    FROM _established WHERE snapshot = 'archive' GROUP BY genre HAVING count(*) >= 200
)
