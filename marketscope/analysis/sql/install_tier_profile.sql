WITH tiers AS (
    SELECT tier_floor::BIGINT AS tier_floor, lead(tier_floor) OVER (ORDER BY tier_floor) AS next_floor
    FROM unnest([0, 1000, 10000, 100000, 1000000, 10000000, 100000000]) t(tier_floor)
), listed AS (
    SELECT *, coalesce(in_app_purchases, false) AS iap, coalesce(ad_supported, false) AS ads FROM _archive
)
SELECT tier_floor, count(app_id) AS app_count,
       100 * count(*) FILTER (NOT free) / nullif(count(free), 0) AS pct_paid,
       100 * count(*) FILTER (free AND iap AND ads) / nullif(count(free), 0) AS pct_iap_ads,
       100 * count(*) FILTER (free AND iap AND NOT ads) / nullif(count(free), 0) AS pct_iap_only,
       100 * count(*) FILTER (free AND NOT iap AND ads) / nullif(count(free), 0) AS pct_ads_only,
       100 * count(*) FILTER (free AND NOT iap AND NOT ads) / nullif(count(free), 0) AS pct_free_only,
       100 * sum(coalesce(histogram[1], 0)) / nullif(sum(list_sum(histogram)), 0) AS pct_star1,
       100 * sum(coalesce(histogram[2], 0)) / nullif(sum(list_sum(histogram)), 0) AS pct_star2,
       100 * sum(coalesce(histogram[3], 0)) / nullif(sum(list_sum(histogram)), 0) AS pct_star3,
       100 * sum(coalesce(histogram[4], 0)) / nullif(sum(list_sum(histogram)), 0) AS pct_star4,
       100 * sum(coalesce(histogram[5], 0)) / nullif(sum(list_sum(histogram)), 0) AS pct_star5
FROM tiers LEFT JOIN listed ON min_installs >= tier_floor AND coalesce(min_installs < next_floor, true)
GROUP BY tier_floor
