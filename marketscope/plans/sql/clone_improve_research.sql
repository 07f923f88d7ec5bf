WITH listed AS (
    SELECT row_number() OVER (ORDER BY clone_score DESC, app_id, title, genre, score, reviews) AS slot,
           app_id, title, genre, min_installs, score, reviews, 'High installs + poor rating' AS reason
    FROM _poor QUALIFY slot <= 40
    UNION ALL
    SELECT 40 + row_number() OVER (ORDER BY stale_score DESC, app_id, title, genre, score) AS slot,
           app_id, title, genre, min_installs, score, NULL, 'Abandoned (2+ years no update)'
    FROM _abandoned QUALIFY slot <= 60
)
SELECT row_number() OVER (ORDER BY slot)::INTEGER AS rank, * EXCLUDE (slot)
FROM (FROM listed QUALIFY slot = min(slot) OVER (PARTITION BY title)) QUALIFY rank <= 30
