SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INTEGER AS rank, genre, count(*) AS winners,
       avg(score) AS avg_score, avg(min_installs) AS avg_installs, sum(min_installs)::BIGINT AS total_installs
FROM _screenable WHERE min_installs >= 1000000 AND score >= 4 GROUP BY genre HAVING count(*) >= 5
