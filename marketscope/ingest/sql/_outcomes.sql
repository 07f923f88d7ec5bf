-- What each baseline would write to its app's queue row.
SELECT p.fetch_id, p.app_id,
       CASE WHEN doc IS NULL THEN 'failed' WHEN l.min_installs >= 100000 THEN 'done'
            ELSE 'skipped_low_installs' END AS status,
       CASE WHEN doc IS NOT NULL THEN coalesce(l.min_installs, 0) END AS min_installs, p.fetched_at AS processed_at,
       CASE WHEN doc IS NULL THEN coalesce(left(error, 1000), 'bad payload') END AS last_error
FROM _payloads p LEFT JOIN _listings l ON l.fetch_id = p.fetch_id WHERE p.baseline_id IS NULL
