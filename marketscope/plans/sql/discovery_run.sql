WITH attempts AS (
    SELECT *, concat(source, '|', country, '|', category, '|', keyword, '|', collection) AS task_key FROM _fetches
), applied AS (
    SELECT *, row_number() OVER w AS turn
    FROM attempts WHERE task_key NOT IN (SELECT task_key FROM discovery_tasks WHERE status = 'done')
    WINDOW w AS (PARTITION BY task_key ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) FILTER (error IS NULL) OVER w = 0
), tasks AS (
    SELECT task_key, source, country, category, keyword, collection FROM discovery_tasks
    UNION ALL
    SELECT task_key, source, country, category, keyword, collection FROM applied
    WHERE turn = 1 AND task_key NOT IN (SELECT task_key FROM discovery_tasks)
)
SELECT t.*, if(error IS NULL, 'done', 'failed') AS status,
       (SELECT count(*) FROM _sightings s WHERE s.fetch_id = a.fetch_id AND a.error IS NULL)::INTEGER AS app_count,
       left(error, 1000) AS last_error, fetched_at AS completed_at
FROM tasks t JOIN (FROM applied QUALIFY turn = max(turn) OVER (PARTITION BY task_key)) a ON a.task_key = t.task_key
UNION ALL
SELECT * FROM discovery_tasks WHERE task_key NOT IN (SELECT task_key FROM applied)
