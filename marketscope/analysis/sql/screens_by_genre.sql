SELECT screen, genre, count(*) AS app_count, avg(min_installs) AS avg_installs, avg(score) AS avg_score,
       avg(months) AS avg_months
FROM (
    SELECT 'clone' AS screen, 15 AS shown, genre, min_installs, score, NULL::DOUBLE AS months FROM _poor
    UNION ALL SELECT 'stale', 12, genre, min_installs, score, months_stale FROM _abandoned
    UNION ALL SELECT 'gold', NULL, genre, min_installs, score, NULL FROM _proven
)
GROUP BY screen, shown, genre
QUALIFY coalesce(row_number() OVER (PARTITION BY screen ORDER BY count(*) DESC, genre) <= shown, true)
