WITH judged AS (
    SELECT snapshot, 'strict' AS cleaning, substring_match,
           genre IS NOT NULL AND score > 0 AND min_installs >= 1000 AS kept
    FROM _flagged
    UNION ALL
    SELECT snapshot, 'loose', substring_match,
           genre IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0
    FROM _flagged
)
SELECT snapshot, cleaning, count(*) AS input_rows, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (kept AND substring_match) AS big_tech_rows,
       count(*) FILTER (kept AND NOT substring_match) AS indie_rows, 100 * kept_rows / input_rows AS pct_kept
FROM judged GROUP BY snapshot, cleaning
