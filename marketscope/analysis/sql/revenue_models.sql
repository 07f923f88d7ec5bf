SELECT app_id, genre,
       CASE WHEN free IS NULL THEN NULL WHEN NOT free THEN 'Paid Premium'
            WHEN contains_ads THEN if(in_app_purchases, 'Hybrid (Ads + IAP)', 'Ad-Supported Only')
            ELSE if(in_app_purchases, 'IAP Only', 'Purely Free') END AS model_by_contains_ads,
       CASE WHEN free IS NULL THEN NULL WHEN NOT free THEN 'Paid Premium'
            WHEN ad_supported THEN if(in_app_purchases, 'Hybrid (Ads + IAP)', 'Ad-Supported Only')
            ELSE if(in_app_purchases, 'IAP Only', 'Purely Free') END AS model_by_ad_supported
FROM apps JOIN _live_genres USING (genre) WHERE size_rank <= 10
