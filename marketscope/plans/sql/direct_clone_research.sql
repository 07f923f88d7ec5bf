SELECT row_number() OVER (ORDER BY clone_appeal DESC, app_id, title, developer, genre, min_installs,
       score)::INTEGER AS rank,
       app_id, title, developer, genre, min_installs, score, clone_appeal, effort
FROM _proven QUALIFY rank <= 30
