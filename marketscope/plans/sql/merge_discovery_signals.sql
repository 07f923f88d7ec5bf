SELECT signal_key, app_id, source, country, category, keyword, collection, chart_rank, discovered_at, false AS is_new
FROM discovery_signals
UNION ALL
SELECT *, true FROM _new_signals
