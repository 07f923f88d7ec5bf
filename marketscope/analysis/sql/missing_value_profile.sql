WITH marks AS (
    SELECT 'archive' AS snapshot, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM (
        SELECT * REPLACE (nullif(score, 'NaN'::DOUBLE) AS score, nullif(price, 'NaN'::DOUBLE) AS price,
                          nullif(minprice, 'NaN'::DOUBLE) AS minprice, nullif(maxprice, 'NaN'::DOUBLE) AS maxprice)
        FROM archive_apps)) ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'live', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM (
        SELECT * REPLACE (nullif(score, 'NaN'::DOUBLE) AS score, nullif(price, 'NaN'::DOUBLE) AS price,
                          nullif(original_price, 'NaN'::DOUBLE) AS original_price)
        FROM apps)) ON COLUMNS(* EXCLUDE (row_count)))
)
SELECT snapshot, name AS column_name, row_count - value AS missing_count,
       coalesce(100 * missing_count / nullif(row_count, 0), 0) AS missing_pct,
       CASE WHEN missing_pct = 0 THEN 'none' WHEN missing_pct < 10 THEN 'low'
            WHEN missing_pct < 50 THEN 'medium' ELSE 'high' END AS band
FROM marks
