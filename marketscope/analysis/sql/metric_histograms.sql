WITH measured AS (
    SELECT 'score' AS metric, 50 AS bins, score AS value FROM _archive WHERE score > 0
    UNION ALL SELECT 'log_reviews', 60, log10(reviews) FROM _archive WHERE reviews > 0
    UNION ALL SELECT 'log_portfolio', 50, log10(app_count) FROM _names
), ranges AS (
    SELECT metric, bins, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM measured GROUP BY metric, bins
), placed AS (
    SELECT metric, value, least(floor((value - low) / (high - low) * bins), bins - 1)::BIGINT AS bin
    FROM measured JOIN ranges USING (metric, bins)
)
SELECT metric, bin::INTEGER AS bin, low + bin * (high - low) / bins AS bin_low,
       low + (bin + 1) * (high - low) / bins AS bin_high, count(value) AS value_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN placed USING (metric, bin)
GROUP BY ALL
