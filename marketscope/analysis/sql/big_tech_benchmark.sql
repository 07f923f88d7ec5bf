SELECT row_number() OVER (ORDER BY min_installs DESC, app_id, title, developer, genre, score)::INTEGER AS rank,
       app_id, title, developer, genre, min_installs, score
FROM _flagged
WHERE snapshot = 'archive' AND substring_match AND genre IS NOT NULL AND title IS NOT NULL
  AND score > 0 AND min_installs >= 50000000
QUALIFY rank <= 15
