WITH listed AS (
    SELECT *, if(score > 0, score, NULL) AS rated, log10(if(min_installs >= 0, min_installs + 1, NULL)) AS installs
    FROM _archive
), measured AS (
    SELECT 'score' AS series, 'All' AS label, rated AS value FROM listed
    UNION ALL SELECT 'score_by_iap', if(in_app_purchases, 'Has IAP', 'No IAP'), rated FROM listed
        WHERE in_app_purchases IS NOT NULL
    UNION ALL SELECT 'installs_by_pricing', if(free, 'Free', 'Paid'), installs FROM listed WHERE free IS NOT NULL
    UNION ALL SELECT 'installs_by_ads', if(ad_supported, 'Ads', 'No Ads'), installs FROM listed
        WHERE ad_supported IS NOT NULL
    UNION ALL SELECT 'iap_price', 'minprice', iap_min_price FROM listed WHERE in_app_purchases AND iap_min_price > 0
    UNION ALL SELECT 'iap_price', 'maxprice', iap_max_price FROM listed WHERE in_app_purchases AND iap_max_price > 0
), quartiles AS (
    SELECT series, label, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM measured GROUP BY series, label
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM measured JOIN quartiles USING (series, label) WHERE value IS NOT NULL
)
SELECT series, label, count(*) AS value_count, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL
