SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY total_installs DESC, developer_id)::INTEGER AS rank,
       developer_id, developer, app_count, total_installs, avg_score
FROM _portfolios WHERE snapshot = 'live' QUALIFY rank <= 15
