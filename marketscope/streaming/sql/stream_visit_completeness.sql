WITH visits AS (
    SELECT coalesce(baseline_id, fetch_id) AS visit_id, app_id,
           count(DISTINCT country) FILTER (baseline_id IS NOT NULL) AS tried,
           coalesce(list(DISTINCT country) FILTER (baseline_id IS NOT NULL AND doc IS NOT NULL), []) AS good,
           min(fetched_at) AS started_at, max(fetched_at) AS ended_at
    FROM _payloads GROUP BY ALL
)
SELECT visit_id, v.app_id,
       CASE o.status WHEN 'done' THEN 'accepted' WHEN 'failed' THEN 'failed'
                     WHEN 'skipped_low_installs' THEN 'skipped' ELSE 'lost' END AS outcome,
       len(good) AS good_markets, tried - len(good) AS failed_markets,
       (SELECT coalesce(list(country ORDER BY country), []) FROM markets
        WHERE o.status = 'done' AND NOT list_contains(good, country)) AS missing_markets,
       started_at, ended_at
FROM visits v LEFT JOIN _outcomes o ON o.fetch_id = visit_id AND o.app_id = v.app_id
