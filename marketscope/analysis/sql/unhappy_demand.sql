SELECT row_number() OVER (ORDER BY sum(min_installs) DESC, genre)::INTEGER AS rank, genre, count(*) AS app_count,
       avg(score) AS avg_score, sum(min_installs)::BIGINT AS total_installs
FROM _archive WHERE genre IS NOT NULL AND title IS NOT NULL AND min_installs >= 100000 AND score > 0 AND score < 3.5
GROUP BY genre QUALIFY rank <= 15
