SELECT app_id, title, genre, min_installs, score, ratings, score * log10(ratings + 1) AS promise_score
FROM _live WHERE min_installs < 100000 AND score >= 4.3 AND ratings >= 50
