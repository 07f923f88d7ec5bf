SELECT 'signal_not_queued' AS check_name, count(*) AS checked,
       count(*) FILTER (app_id NOT IN (SELECT app_id FROM app_queue)) AS violations
FROM discovery_signals
UNION ALL
SELECT 'signal_key_mismatch', count(*), count(*) FILTER (signal_key <> concat(
    app_id, '|', source, '|', country, '|', category, '|', keyword, '|', collection, '|', nullif(chart_rank, 0)))
FROM discovery_signals
UNION ALL
SELECT 'task_key_mismatch', count(*),
       count(*) FILTER (task_key <> concat(source, '|', country, '|', category, '|', keyword, '|', collection))
FROM discovery_tasks
UNION ALL
SELECT 'stats_without_app', count(*), count(*) FILTER (app_id NOT IN (SELECT app_id FROM apps)) FROM app_country_stats
UNION ALL
SELECT 'stats_unknown_market', count(*), count(*) FILTER (country NOT IN (SELECT country FROM markets))
FROM app_country_stats
UNION ALL
SELECT 'saved_not_done', count(*), count(*) FILTER (app_id NOT IN (SELECT app_id FROM app_queue WHERE status = 'done'))
FROM apps
UNION ALL
SELECT 'saved_missing_market', count(*), count(*) FILTER (EXISTS (
    SELECT country FROM markets EXCEPT SELECT country FROM app_country_stats s WHERE s.app_id = a.app_id))
FROM apps a
UNION ALL
SELECT 'count_below_signals', count(*),
       count(*) FILTER (source_count < (SELECT count(*) FROM discovery_signals s WHERE s.app_id = q.app_id))
FROM app_queue q
UNION ALL
SELECT 'done_not_saved', count(*), count(*) FILTER (app_id NOT IN (SELECT app_id FROM apps))
FROM app_queue WHERE status = 'done'
