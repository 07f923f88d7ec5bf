WITH binned AS (
    SELECT snapshot, round(score * 10)::INTEGER AS score_tenths FROM _archive WHERE round(score * 10) >= 10
    UNION ALL
    SELECT snapshot, round_even(score * 10, 0)::INTEGER FROM _live WHERE score IS NOT NULL
)
SELECT snapshot, score_tenths, count(*) AS app_count, count(*) / sum(count(*)) OVER (PARTITION BY snapshot) AS share
FROM binned GROUP BY snapshot, score_tenths
