SELECT p.*, status AS previous_status, last_error
FROM _planned p LEFT JOIN discovery_tasks t ON t.task_key = p.task_key WHERE status IS DISTINCT FROM 'done'
