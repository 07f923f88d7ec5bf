WITH genres AS (
    SELECT genre, count(*) AS app_count, coalesce(sum(min_installs), 0)::BIGINT AS total_installs,
           avg(min_installs) AS avg_installs, avg(score) FILTER (score > 0) AS avg_score,
           100 * avg(free::INTEGER) AS pct_free, 100 * avg(in_app_purchases::INTEGER) AS pct_iap,
           count(*) FILTER (score > 0) AS rated
    FROM _archive WHERE genre IS NOT NULL GROUP BY genre
), placed AS (
    SELECT *, app_count >= median(app_count::DOUBLE) OVER () AS crowded,
           avg_installs >= median(avg_installs) OVER () AS wanted
    FROM genres
)
SELECT * EXCLUDE (rated, crowded, wanted), (SELECT avg(avg_score) FROM genres WHERE rated >= 100) AS benchmark_score,
       CASE WHEN wanted IS NULL THEN 'Crowded & Weak' WHEN wanted AND crowded THEN 'Saturated'
            WHEN wanted THEN 'Opportunity' WHEN crowded THEN 'Crowded & Weak' ELSE 'Niche' END AS quadrant
FROM placed
