SELECT app_id, title, coalesce(genre, 'Unknown') AS genre, score, min_installs, reviews, ratings,
       log10(min_installs + 1) AS log_installs, log10(if(reviews >= 0, reviews + 1, NULL)) AS log_reviews,
       log10(if(ratings >= 0, ratings + 1, NULL)) AS log_ratings
FROM _archive WHERE min_installs >= 0 AND (reviews >= 0 OR ratings >= 0)
