SELECT *, row_number() OVER (ORDER BY app_count, keyword) <= 5 AS is_quiet
FROM (
    SELECT row_number() OVER (ORDER BY count(DISTINCT app_id) DESC, keyword)::INTEGER AS rank, keyword,
           count(DISTINCT app_id) AS app_count, avg(chart_rank) AS avg_rank
    FROM discovery_signals WHERE source = 'search' AND keyword IS NOT NULL GROUP BY keyword QUALIFY rank <= 25
)
