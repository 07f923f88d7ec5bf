SELECT app_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count, count(*) > 1 AS conflicting
FROM (
    SELECT * REPLACE (nullif(score, 'NaN'::DOUBLE) AS score, nullif(price, 'NaN'::DOUBLE) AS price,
                      nullif(minprice, 'NaN'::DOUBLE) AS minprice, nullif(maxprice, 'NaN'::DOUBLE) AS maxprice),
           count(*) AS copies
    FROM archive_apps GROUP BY ALL
)
GROUP BY app_id HAVING row_count > 1
