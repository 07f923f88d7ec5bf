WITH labelled AS (
    SELECT min_installs, score, unnest(['pricing', 'model']) AS dimension, unnest([
        if(free, 'Free', 'Paid'),
        CASE WHEN NOT free THEN 'Paid' WHEN in_app_purchases AND ad_supported THEN 'Free + IAP + Ads'
             WHEN in_app_purchases THEN 'Free + IAP' WHEN ad_supported THEN 'Free + Ads' ELSE 'Free Only' END
    ]) AS label
    FROM _archive WHERE free IS NOT NULL
)
SELECT dimension, label, count(*) AS app_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS pct,
       avg(min_installs) AS avg_installs, avg(score) FILTER (score > 0) AS avg_score
FROM labelled GROUP BY dimension, label
