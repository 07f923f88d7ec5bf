SELECT app_id, coalesce(status, 'pending') AS status, min_installs,
       coalesce(source_count, 0) + coalesce(sighting_count, 0) AS source_count,
       if(q.status IS NULL, s.first_discovered_at, q.first_discovered_at) AS first_discovered_at,
       greatest(q.last_discovered_at, s.last_discovered_at) AS last_discovered_at, processed_at, last_error
FROM app_queue q FULL JOIN _sighting_counts s USING (app_id)
