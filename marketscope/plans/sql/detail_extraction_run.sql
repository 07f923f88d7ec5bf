WITH applied AS (
    SELECT * FROM _outcomes WHERE app_id IN (SELECT app_id FROM app_queue WHERE status IN ('pending', 'failed'))
    QUALIFY count(*) FILTER (status <> 'failed') OVER (
        PARTITION BY app_id ORDER BY processed_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), latest AS (
    FROM applied QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY processed_at DESC, fetch_id DESC) = 1
)
SELECT q.* REPLACE (l.status AS status, l.min_installs AS min_installs, l.processed_at AS processed_at,
                    l.last_error AS last_error)
FROM app_queue q JOIN latest l ON l.app_id = q.app_id
UNION ALL
SELECT * FROM app_queue WHERE app_id NOT IN (SELECT app_id FROM latest)
