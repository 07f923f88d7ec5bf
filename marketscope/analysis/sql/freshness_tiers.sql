SELECT tier_order, tier, count(age) AS app_count, avg(score) FILTER (score > 0) AS avg_score,
       median(ratings::DOUBLE) AS median_ratings, median(min_installs::DOUBLE) AS median_installs,
       avg(signals) AS avg_signals
FROM (VALUES (1, '<90 days', 0, 90), (2, '90-180 days', 90, 180), (3, '180-365 days', 180, 365),
             (4, '1-2 years', 365, 730),
             (5, '2+ years', 730, NULL)) t(tier_order, tier, youngest, too_old)
LEFT JOIN (SELECT *, (SELECT count(*) FROM discovery_signals s WHERE s.app_id = a.app_id) AS signals FROM _aged a)
       ON age >= youngest AND coalesce(age < too_old, true)
GROUP BY tier_order, tier
