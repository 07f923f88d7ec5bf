SELECT l.app_id, l.updated_at, year(timezone('UTC', l.updated_at))::INTEGER AS updated_year, age::BIGINT AS days_stale,
       if(age > 1800, 60, age / 30) AS months_stale
FROM _live l LEFT JOIN _aged a ON a.app_id = l.app_id
