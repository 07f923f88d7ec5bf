SELECT effort, nullif(count(app_id), 0) AS app_count, avg(min_installs) AS avg_installs, avg(score) AS avg_score
FROM unnest(['LOW', 'MEDIUM', 'HIGH']) e(effort) LEFT JOIN _proven USING (effort) GROUP BY effort
