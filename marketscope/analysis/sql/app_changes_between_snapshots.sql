SELECT coalesce(a.app_id, l.app_id) AS app_id,
       CASE WHEN a.app_id IS NULL THEN 'live_only' WHEN l.app_id IS NULL THEN 'archive_only'
            ELSE 'both' END AS presence,
       a.genre AS archive_genre, l.genre AS live_genre, a.min_installs AS archive_installs,
       l.min_installs AS live_installs,
       a.score AS archive_score, l.score AS live_score, l.min_installs - a.min_installs AS installs_change,
       CASE WHEN a.score > 0 AND l.score > 0 THEN l.score - a.score END AS score_change,
       a.genre <> l.genre AS genre_changed
FROM (FROM _archive QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY min_installs DESC, score DESC, genre) = 1) a
FULL JOIN _live l ON a.app_id = l.app_id
