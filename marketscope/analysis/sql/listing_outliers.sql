SELECT rule, app_id, title, developer, genre, min_installs, score, ratings, reviews, price
FROM (
    SELECT 'viral_but_poor' AS rule, * FROM _archive WHERE min_installs >= 1000000 AND score > 0 AND score < 3.5
    UNION ALL SELECT 'inflated_rating', * FROM _archive WHERE score >= 4.9 AND ratings <= 50
    UNION ALL SELECT 'overpriced', * FROM _archive WHERE marked_paid AND price > 20 AND min_installs < 1000
)
