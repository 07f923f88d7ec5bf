WITH gaps AS (
    SELECT a.app_id, a.country, a.score, avg(b.score) AS elsewhere
    FROM _latest_figures a JOIN _latest_figures b ON a.app_id = b.app_id AND a.country <> b.country
    WHERE a.score > 0 AND b.score > 0 GROUP BY ALL
), levels AS (
    SELECT 'country' AS level, '' AS genre, * FROM gaps
    UNION ALL SELECT 'genre', genre, gaps.* FROM gaps JOIN apps USING (app_id) WHERE genre IS NOT NULL
), summary AS (
    SELECT level, country, genre, count(*) AS app_count, avg(score) AS avg_score, avg(elsewhere) AS avg_elsewhere,
           avg(score - elsewhere) AS avg_gap, stddev_samp(score - elsewhere) AS gap_std
    FROM levels GROUP BY ALL
)
SELECT * REPLACE (if(abs(avg_gap) <= 1e-9, 0, avg_gap) AS avg_gap, if(gap_std <= 1e-9, 0, gap_std) AS gap_std)
FROM summary
