WITH genres AS (
    SELECT genre, count(*) AS app_count, avg(min_installs) AS avg_installs, avg(score) AS avg_score,
           stddev_samp(score) AS score_std, max(score) AS max_score, quantile_cont(score, 0.75) AS p75_score
    FROM _established WHERE snapshot = 'archive' GROUP BY genre HAVING count(*) >= 100
), scored AS (
    SELECT *, 0.5 * avg_installs / max(avg_installs) OVER () + 0.5 * (4.5 - p75_score) / 4.5 AS opportunity_score
    FROM genres
)
SELECT row_number() OVER (ORDER BY opportunity_score DESC, genre)::INTEGER AS rank, * FROM scored QUALIFY rank <= 20
