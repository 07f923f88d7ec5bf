WITH found AS (
    SELECT app_id, source, coalesce(country, '') AS country, count(*) AS signals FROM discovery_signals GROUP BY ALL
), progress AS (
    SELECT f.*, (SELECT count(*) FROM found o WHERE o.app_id = f.app_id) = 1 AS alone,
           (SELECT status FROM app_queue q WHERE q.app_id = f.app_id) AS status,
           f.app_id IN (SELECT app_id FROM apps) AS saved,
           EXISTS (FROM app_country_stats s WHERE s.app_id = f.app_id AND s.country = f.country) AS has_stats
    FROM found f
)
SELECT source, country, sum(signals)::BIGINT AS signal_count, count(*) AS discovered_apps,
       count(*) FILTER (alone) AS exclusive_apps, count(*) FILTER (status = 'pending') AS pending_apps,
       count(*) FILTER (status = 'failed') AS failed_apps,
       count(*) FILTER (status = 'skipped_low_installs') AS skipped_apps,
       count(*) FILTER (status = 'done') AS done_apps, count(*) FILTER (saved) AS saved_apps,
       count(*) FILTER (has_stats) AS local_stats_apps
FROM progress GROUP BY source, country
