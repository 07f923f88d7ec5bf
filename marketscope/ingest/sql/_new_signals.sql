-- The earliest sighting of each signal that is not stored yet.
SELECT * FROM (
    SELECT concat(app_id, '|', source, '|', country, '|', category, '|', keyword, '|', collection, '|', chart_rank)
               AS signal_key,
           app_id, source, country, category, keyword, collection, chart_rank, fetched_at AS discovered_at
    FROM _sightings QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY fetched_at, fetch_id) = 1
) ANTI JOIN discovery_signals USING (signal_key)
