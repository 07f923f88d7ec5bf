WITH shares AS (
    SELECT bucket_order, bucket, count(age) AS app_count, 100 * count(age) / nullif(sum(count(age)) OVER (), 0) AS pct
    FROM (VALUES (1, '<1 month', 1, 30), (2, '1-3 months', 31, 90), (3, '3-6 months', 91, 180),
                 (4, '6-12 months', 181, 365),
                 (5, '1-2 years', 366, 730), (6, '2+ years', 731, 100000)) b(bucket_order, bucket, youngest, oldest)
    LEFT JOIN _aged ON age BETWEEN youngest AND oldest
    GROUP BY bucket_order, bucket
)
SELECT *, sum(pct) FILTER (bucket_order <= 2) OVER () AS fresh_pct,
       sum(pct) FILTER (bucket_order >= 5) OVER () AS stale_pct
FROM shares
