WITH attempts AS (
    SELECT *, concat(source, '|', country, '|', category, '|', keyword, '|', collection) AS task_key FROM _fetches
), applied AS (
    SELECT fetch_id FROM attempts WHERE task_key NOT IN (SELECT task_key FROM discovery_tasks WHERE status = 'done')
    QUALIFY count(*) FILTER (error IS NULL) OVER (
        PARTITION BY task_key ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), queue AS (
    SELECT app_id, coalesce(status, 'pending') AS queued_as, status IS NULL AS is_new,
           coalesce(source_count, 0) + coalesce(seen, 0) AS source_count
    FROM app_queue
    FULL JOIN (SELECT app_id, count(*) AS seen FROM _sightings JOIN applied USING (fetch_id) GROUP BY ALL)
        USING (app_id)
), decided AS (
    SELECT app_id,
           coalesce(first(status ORDER BY processed_at, fetch_id) FILTER (status <> 'failed'), 'failed') AS outcome
    FROM _outcomes JOIN queue USING (app_id) WHERE queued_as IN ('pending', 'failed') GROUP BY app_id
)
SELECT app_id, coalesce(outcome, queued_as) AS status, source_count, is_new,
       app_id IN (SELECT app_id FROM apps) OR outcome IS NOT DISTINCT FROM 'done' AS is_saved
FROM queue LEFT JOIN decided USING (app_id)
