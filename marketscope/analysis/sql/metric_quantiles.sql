WITH measured AS (
    SELECT 'score' AS metric, score AS value FROM _archive WHERE score > 0
    UNION ALL SELECT 'reviews', reviews FROM _archive WHERE reviews > 0
    UNION ALL SELECT 'log_reviews', log10(reviews) FROM _archive WHERE reviews > 0
    UNION ALL SELECT 'max_iap_price', iap_max_price FROM _archive WHERE in_app_purchases
)
SELECT metric, count(value) AS value_count, avg(value) AS mean, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99,
       100 * avg((CASE metric WHEN 'score' THEN value >= 4 WHEN 'max_iap_price' THEN value > 99.99 END)::INTEGER)
           AS pct_high,
       100 * avg((value < 3)::INTEGER) FILTER (metric = 'score') AS pct_low
FROM unnest(['score', 'reviews', 'log_reviews', 'max_iap_price']) m(metric) LEFT JOIN measured USING (metric)
GROUP BY metric
