SELECT country, keyword, row_number() OVER (PARTITION BY country ORDER BY min(slot)) AS position,
       arg_min(kind, slot[1]) AS origin, count(*) OVER (PARTITION BY keyword) AS market_count
FROM _mentions GROUP BY country, keyword
