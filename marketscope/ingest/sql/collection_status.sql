SELECT 'table' AS section, 'app_queue' AS name, count(*) AS row_count FROM app_queue
UNION ALL SELECT 'table', 'discovery_signals', count(*) FROM discovery_signals
UNION ALL SELECT 'table', 'discovery_tasks', count(*) FROM discovery_tasks
UNION ALL SELECT 'table', 'apps', count(*) FROM apps
UNION ALL SELECT 'table', 'app_country_stats', count(*) FROM app_country_stats
UNION ALL SELECT 'queue_status', status, count(*) FROM app_queue GROUP BY status
UNION ALL SELECT 'task_status', status, count(*) FROM discovery_tasks GROUP BY status
