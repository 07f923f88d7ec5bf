SELECT row_number() OVER (ORDER BY clone_score DESC, app_id, title, developer, genre, min_installs, score,
       reviews) AS rank,
       app_id, title, developer, genre, min_installs, score, reviews, clone_score
FROM _poor
