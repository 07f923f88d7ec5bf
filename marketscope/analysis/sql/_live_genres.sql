-- Live genres numbered from the largest.
SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) AS size_rank
FROM apps WHERE genre IS NOT NULL
GROUP BY genre
