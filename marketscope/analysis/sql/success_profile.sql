SELECT if(min_installs >= 10000000, 'hit', 'other') AS segment, count(*) AS app_count,
       100 * avg(free::INTEGER) AS pct_free, 100 * avg(in_app_purchases::INTEGER) AS pct_iap,
       median(score) FILTER (score > 0) AS median_score, median(reviews::DOUBLE) AS median_reviews,
       median((2024 - released_year)::DOUBLE) AS median_age, median(screenshot_count::DOUBLE) AS median_screenshots
FROM _archive WHERE min_installs IS NOT NULL GROUP BY segment
