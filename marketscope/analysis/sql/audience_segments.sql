WITH rated AS (SELECT * FROM _live WHERE content_rating IS NOT NULL), leveled AS (
    SELECT 'rating' AS level, content_rating, '' AS genre, score, min_installs, count(*) OVER () AS whole FROM rated
    UNION ALL
    SELECT 'genre', content_rating, genre, score, min_installs, count(*) OVER (PARTITION BY content_rating) FROM rated
)
SELECT level, content_rating, genre, count(*) AS app_count, 100 * count(*) / max(whole) AS pct,
       avg(score) FILTER (score > 0) AS avg_score, coalesce(sum(min_installs), 0)::BIGINT AS total_installs,
       avg(min_installs) AS avg_installs
FROM leveled WHERE genre IS NOT NULL GROUP BY level, content_rating, genre
