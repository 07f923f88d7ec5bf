SELECT p.source, p.country, count(*) AS planned_tasks, count(*) FILTER (status = 'done') AS done_tasks,
       count(*) FILTER (status <> 'done') AS failed_tasks, count(*) FILTER (status IS NULL) AS untried_tasks,
       coalesce(sum(app_count) FILTER (status = 'done'), 0)::BIGINT AS sightings,
       100 * done_tasks / planned_tasks AS pct_done
FROM _planned p LEFT JOIN discovery_tasks t ON t.task_key = p.task_key GROUP BY p.source, p.country
