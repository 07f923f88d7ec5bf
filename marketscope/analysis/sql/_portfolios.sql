-- Figures per snapshot, scope and developer account.
SELECT snapshot, scope, developer_id, min(developer) AS developer, count(*) AS app_count,
       coalesce(sum(min_installs), 0)::BIGINT AS total_installs, avg(score) AS avg_score
FROM _scoped WHERE developer_id IS NOT NULL
GROUP BY snapshot, scope, developer_id
