SELECT row_number() OVER (ORDER BY app_count DESC, developer)::INTEGER AS rank, *,
       coalesce(avg_score < 3, false) AS low_quality
FROM _names WHERE app_count >= 50
