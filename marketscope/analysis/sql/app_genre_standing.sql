WITH peers AS (SELECT *, if(score > 0, score, NULL) AS rating FROM _catalog WHERE genre IS NOT NULL)
SELECT snapshot, app_id, genre, score, min_installs, reviews,
       if(rating IS NULL, NULL, 50 * (rank() OVER s - 1 + count(*) OVER s) / count(rating) OVER g) AS score_percentile,
       if(min_installs IS NULL, NULL, 50 * (rank() OVER i - 1 + count(*) OVER i) / count(min_installs) OVER g)
           AS installs_percentile,
       if(reviews IS NULL, NULL, 50 * (rank() OVER r - 1 + count(*) OVER r) / count(reviews) OVER g)
           AS reviews_percentile
FROM peers
WINDOW g AS (PARTITION BY snapshot, genre), s AS (PARTITION BY snapshot, genre ORDER BY rating),
       i AS (PARTITION BY snapshot, genre ORDER BY min_installs), r AS (PARTITION BY snapshot, genre ORDER BY reviews)
