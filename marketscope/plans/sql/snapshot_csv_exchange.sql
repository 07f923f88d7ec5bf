SELECT app_id, title, genre, categories, min_installs, score, ratings, reviews,
       price, free, currency, developer, developer_id, content_rating, ad_supported,
       contains_ads, in_app_purchases, size, updated, version, description, summary,
       (SELECT count(*) FROM app_country_stats s WHERE s.app_id = a.app_id) AS country_rows,
       (SELECT count(*) FROM discovery_signals s WHERE s.app_id = a.app_id) AS signal_rows
FROM apps a
