WITH ranked AS (
    SELECT genre, row_number() OVER (ORDER BY avg(score) DESC, genre)::INTEGER AS rank, count(*) AS app_count,
           avg(score) AS avg_score
    FROM _live WHERE genre IS NOT NULL GROUP BY genre HAVING count(*) >= 15
), shown AS (
    (SELECT 'best' AS side, * FROM ranked ORDER BY rank LIMIT 8)
    UNION ALL
    (SELECT 'worst', * FROM ranked ORDER BY rank DESC LIMIT 8)
)
SELECT *, coalesce(avg_score >= median(avg_score) OVER (), false) AS at_or_above_median FROM shown
