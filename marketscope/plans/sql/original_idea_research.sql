WITH candidates AS (
    SELECT genre, count(*) AS app_count, avg(score) AS avg_score, avg(min_installs) AS avg_installs
    FROM _established WHERE snapshot = 'archive' GROUP BY genre HAVING count(*) >= 200
), today AS (
    SELECT genre, avg(min_installs) / max(avg(min_installs)) OVER () AS level
    FROM _established WHERE snapshot = 'live' GROUP BY genre HAVING count(*) >= 5
), scored AS (
    SELECT c.*, coalesce((avg_installs - min(avg_installs) OVER ())
                         / nullif(max(avg_installs) OVER () - min(avg_installs) OVER (), 0), 0) AS install_score,
           1 - (avg_score - 1) / 4 AS quality_gap, coalesce(level, 0) AS growth,
           0.35 * install_score + 0.40 * quality_gap + 0.25 * growth AS final_score
    FROM candidates c LEFT JOIN today USING (genre)
)
SELECT row_number() OVER (ORDER BY final_score DESC, genre)::INTEGER AS rank, * FROM scored QUALIFY rank <= 20
