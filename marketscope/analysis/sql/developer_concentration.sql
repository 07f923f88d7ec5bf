WITH sorted AS (
    SELECT *, total_installs AS installs, count(*) OVER (PARTITION BY snapshot, scope) AS n,
           row_number() OVER w AS place,
           sum(total_installs) OVER w AS running
    FROM _portfolios WHERE total_installs >= 0
    WINDOW w AS (PARTITION BY snapshot, scope ORDER BY total_installs, developer_id)
), measured AS (
    SELECT snapshot, scope, count(n) AS developer_count, coalesce(sum(installs), 0)::BIGINT AS total_installs,
           coalesce((count(n) + 1 - 2 * sum(running) / nullif(sum(installs), 0)) / count(n), 0) AS gini,
           100 * sum(installs) FILTER (place > n - greatest(1, n // 100)) / nullif(sum(installs), 0) AS top_percent_pct,
           100 * avg((app_count = 1)::INTEGER) AS single_app_pct
    FROM (VALUES ('archive', 'all'), ('archive', 'indie'), ('live', 'all'), ('live', 'indie')) g(snapshot, scope)
    LEFT JOIN sorted USING (snapshot, scope)
    GROUP BY snapshot, scope
)
SELECT m.*, 100 * (a.total_installs - m.total_installs) / nullif(a.total_installs, 0) AS excluded_installs_pct
FROM measured m JOIN measured a ON a.snapshot = m.snapshot AND a.scope = 'all'
