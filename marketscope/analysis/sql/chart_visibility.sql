SELECT category, count(*) AS signal_count, row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS rank
FROM discovery_signals WHERE source = 'chart_page' AND category IS NOT NULL GROUP BY category
