WITH labelled AS (
    SELECT ads_flag, genre,
           CASE WHEN NOT free THEN 'Paid Premium' WHEN ads AND in_app_purchases THEN 'Hybrid (Ads + IAP)'
                WHEN ads THEN 'Ad-Supported Only' WHEN in_app_purchases THEN 'IAP Only' ELSE 'Purely Free' END AS model
    FROM (SELECT *, unnest(['contains_ads', 'ad_supported']) AS ads_flag, unnest([contains_ads, ad_supported]) AS ads
        FROM apps)
    WHERE free IS NOT NULL
), grid AS (
    SELECT *, unnest(['Paid Premium', 'Hybrid (Ads + IAP)', 'Ad-Supported Only', 'IAP Only', 'Purely Free']) AS model
    FROM (SELECT unnest(['contains_ads', 'ad_supported']) AS ads_flag, genre FROM _live_genres WHERE size_rank <= 10)
)
SELECT g.*, count(*) FILTER (l.genre = g.genre AND l.model = g.model) AS app_count,
       coalesce(100 * app_count / nullif(count(*) FILTER (l.genre = g.genre), 0), 0) AS pct,
       coalesce(100 * count(*) FILTER (l.model = g.model) / nullif(count(l.model), 0), 0) AS overall_pct
FROM grid g LEFT JOIN labelled l ON g.ads_flag = l.ads_flag
GROUP BY g.ads_flag, g.genre, g.model
