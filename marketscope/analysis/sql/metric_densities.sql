WITH measured AS (
    SELECT 'score' AS metric, 50 AS bins, score AS value FROM _archive WHERE score > 0
    UNION ALL SELECT 'log_reviews', 60, log10(reviews) FROM _archive WHERE reviews > 0
    UNION ALL SELECT 'log_portfolio', 50, log10(app_count) FROM _names
), shapes AS (
    SELECT metric, count(*) AS value_count, min(value) AS low, max(value) AS high,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, unnest(range(200))::INTEGER AS point
    FROM measured GROUP BY metric HAVING low < high
), curves AS (
    SELECT metric, point, low + point * (high - low) / 199 AS x, value_count, bandwidth,
           (high - low) / bins AS bin_width,
           avg(exp(-pow((low + point * (high - low) / 199 - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())))
               AS height
    FROM measured JOIN shapes USING (metric) GROUP BY ALL
)
SELECT metric, point, x, value_count, bandwidth, if(height < 1e-12, 0, height) AS density,
       density * value_count * bin_width AS curve_count
FROM curves
