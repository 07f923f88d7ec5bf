SELECT row_number() OVER (ORDER BY source_count DESC, first_discovered_at, app_id) AS position,
       app_id, status, source_count, first_discovered_at
FROM app_queue WHERE status IN ('pending', 'failed')
