SELECT snapshot, row_number() OVER (PARTITION BY snapshot ORDER BY count(*) DESC, genre)::INTEGER AS rank,
       genre, count(*) AS app_count
FROM _catalog WHERE genre IS NOT NULL GROUP BY snapshot, genre QUALIFY rank <= 20
