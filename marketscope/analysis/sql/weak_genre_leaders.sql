SELECT *, if(is_weak, row_number() OVER (PARTITION BY is_weak ORDER BY min_installs DESC, genre),
       NULL)::INTEGER AS weak_rank
FROM (
    SELECT genre, app_id, title, developer, min_installs, score, reviews, score < 4 AS is_weak
    FROM _established WHERE snapshot = 'live' AND title IS NOT NULL AND min_installs >= 10000
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY min_installs DESC, app_id) = 1
)
