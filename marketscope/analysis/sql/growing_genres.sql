WITH ranked AS (
    SELECT row_number() OVER (ORDER BY avg(min_installs) DESC, genre)::INTEGER AS rank, genre, count(*) AS app_count,
           avg(score) AS avg_score, sum(min_installs)::BIGINT AS total_installs, avg(min_installs) AS installs_per_app,
           avg(reviews) AS avg_reviews
    FROM _established WHERE snapshot = 'live' GROUP BY genre HAVING count(*) >= 5
), underserved AS (
    SELECT genre FROM _established WHERE snapshot = 'archive' GROUP BY genre HAVING count(*) >= 200
    QUALIFY avg(score) < 3.8 AND avg(min_installs) >= median(avg(min_installs)) OVER ()
)
SELECT *, genre IN (SELECT trim(genre) FROM ranked WHERE rank <= 20)
          AND genre IN (SELECT trim(genre) FROM underserved) AS double_signal
FROM ranked
