-- Both snapshots in the catalog schema, with NaN as null.
SELECT 'archive' AS snapshot, app_id, title, genre, developer, developer_id, min_installs, ratings, reviews,
       nullif(score, 'NaN'::DOUBLE) AS score, nullif(price, 'NaN'::DOUBLE) AS price,
       free = 1 AS free, contains_ads = 1 AS contains_ads, ad_supported = 1 AS ad_supported,
       offers_iap = 1 AS in_app_purchases,
       nullif(minprice, 'NaN'::DOUBLE) AS iap_min_price, nullif(maxprice, 'NaN'::DOUBLE) AS iap_max_price,
       [histogram1, histogram2, histogram3, histogram4, histogram5] AS histogram,
       len_screenshots AS screenshot_count, released_year,
       CASE WHEN regexp_full_match(date_updated, '\d{4}-\d\d-\d\d') AND date_updated NOT LIKE '0000%'
            THEN timezone('UTC', try_cast(date_updated AS DATE)::TIMESTAMP) END AS updated_at,
       NULL::VARCHAR AS content_rating, archive_apps.free = 0 AS marked_paid
FROM archive_apps
UNION ALL
SELECT 'live', app_id, title, genre, developer, developer_id, min_installs, ratings, reviews,
       nullif(score, 'NaN'::DOUBLE), nullif(price, 'NaN'::DOUBLE), free, contains_ads, ad_supported, in_app_purchases,
       NULL, NULL, histogram, len(screenshots)::INTEGER, NULL,
       to_timestamp(CASE WHEN updated BETWEEN -9223372036 AND 9223372036 THEN updated END), content_rating, NOT free
FROM apps
