WITH prices AS (SELECT snapshot, price FROM _catalog WHERE NOT free AND price > 0 AND price < 100), ranges AS (
    SELECT snapshot, min(price) - if(min(price) = max(price), 0.5, 0) AS low,
           max(price) + if(min(price) = max(price), 0.5, 0) AS high, median(price) AS median_price
    FROM prices GROUP BY snapshot
)
SELECT snapshot, bin::INTEGER AS bin, low + bin * (high - low) / 40 AS bin_low,
       low + (bin + 1) * (high - low) / 40 AS bin_high,
       count(*) FILTER (least(floor((price - low) / (high - low) * 40), 39) = bin) AS app_count, median_price
FROM (SELECT *, unnest(range(40)) AS bin FROM ranges) JOIN prices USING (snapshot)
GROUP BY ALL
