-- Good detail fetches as listings. requested is the app that the fetch asked for.
SELECT fetch_id, country, fetched_at, baseline_id, p.app_id AS requested,
       doc ->> 'appId' AS app_id,
       doc ->> 'title' AS title,
       doc ->> 'description' AS description,
       doc ->> 'summary' AS summary,
       doc ->> 'installs' AS installs,
       try_cast((doc -> 'minInstalls')::VARCHAR AS BIGINT) AS min_installs,
       try_cast((doc -> if(json_exists(doc, 'maxInstalls'), 'maxInstalls', 'realInstalls'))::VARCHAR AS BIGINT)
           AS max_installs,
       try_cast((doc -> 'score')::VARCHAR AS DOUBLE) AS score,
       try_cast((doc -> 'ratings')::VARCHAR AS BIGINT) AS ratings,
       try_cast((doc -> 'reviews')::VARCHAR AS BIGINT) AS reviews,
       try_cast((doc -> 'histogram') AS BIGINT[]) AS histogram,
       try_cast((doc -> 'price')::VARCHAR AS DOUBLE) AS price,
       CASE (doc -> 'free')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS free,
       doc ->> 'currency' AS currency,
       CASE if(json_exists(doc, 'sale'), (doc -> 'sale'), 'false')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS sale,
       doc ->> 'saleTime' AS sale_time,
       try_cast((doc -> 'originalPrice')::VARCHAR AS DOUBLE) AS original_price,
       doc ->> 'developer' AS developer,
       doc ->> 'developerId' AS developer_id,
       doc ->> 'developerEmail' AS developer_email,
       doc ->> 'developerWebsite' AS developer_website,
       doc ->> 'developerAddress' AS developer_address,
       doc ->> 'privacyPolicy' AS privacy_policy,
       doc ->> 'genre' AS genre,
       doc ->> 'genreId' AS genre_id,
       try_cast((doc -> 'categories') AS STRUCT(name VARCHAR, id VARCHAR)[]) AS categories,
       doc ->> 'icon' AS icon,
       doc ->> 'headerImage' AS header_image,
       try_cast((doc -> 'screenshots') AS VARCHAR[]) AS screenshots,
       doc ->> 'video' AS video,
       doc ->> 'videoImage' AS video_image,
       doc ->> 'contentRating' AS content_rating,
       doc ->> 'contentRatingDescription' AS content_rating_description,
       CASE (doc -> 'adSupported')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS ad_supported,
       CASE if(json_exists(doc, 'containsAds'), (doc -> 'containsAds'), 'false')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS contains_ads,
       CASE (doc -> if(json_exists(doc, 'inAppPurchases'), 'inAppPurchases', 'offersIAP'))::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS in_app_purchases,
       doc ->> 'size' AS size,
       doc ->> 'androidVersion' AS android_version,
       doc ->> 'androidVersionText' AS android_version_text,
       doc ->> 'developerInternalID' AS developer_internal_id,
       doc ->> 'requiredAndroidVersion' AS required_android_version,
       doc ->> 'interactiveElements' AS interactive_elements,
       try_cast((doc -> 'updated')::VARCHAR AS BIGINT) AS updated,
       doc ->> 'version' AS version,
       doc ->> 'recentChanges' AS recent_changes
FROM _payloads p WHERE doc IS NOT NULL
