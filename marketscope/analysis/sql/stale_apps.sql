SELECT row_number() OVER (ORDER BY stale_score DESC, app_id, title, developer, genre, min_installs, score) AS rank,
       app_id, title, developer, genre, min_installs, score, months_stale, stale_score
FROM _abandoned
