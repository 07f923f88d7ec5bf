SELECT 'top_apps' AS section, row_number() OVER (ORDER BY min_installs DESC, ratings DESC, app_id)::INTEGER AS rank,
       app_id, title, genre, min_installs, ratings, score, NULL::BIGINT AS app_count
FROM _live QUALIFY rank <= 25
UNION ALL
SELECT 'genres', row_number() OVER (ORDER BY count(*) DESC, genre)::INTEGER AS rank,
       NULL, NULL, genre, NULL, NULL, avg(score), count(*)
FROM _live GROUP BY genre QUALIFY rank <= 25
