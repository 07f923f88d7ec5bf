WITH years AS (
    SELECT released_year, 2024 - released_year AS app_age, count(*) AS app_count,
           avg(score) FILTER (score > 0) AS avg_score, avg(min_installs) AS avg_installs,
           100 * avg((NOT free)::INTEGER) AS pct_paid, 100 * avg(in_app_purchases::INTEGER) AS pct_iap,
           100 * avg(ad_supported::INTEGER) AS pct_ads
    FROM _archive WHERE released_year BETWEEN 2012 AND 2023 GROUP BY released_year
)
SELECT y.*, y.app_count - p.app_count AS app_count_change, y.avg_score - p.avg_score AS avg_score_change,
       y.avg_installs - p.avg_installs AS avg_installs_change, y.pct_paid - p.pct_paid AS pct_paid_change,
       y.pct_iap - p.pct_iap AS pct_iap_change, y.pct_ads - p.pct_ads AS pct_ads_change
FROM years y LEFT JOIN years p ON p.released_year = y.released_year - 1
