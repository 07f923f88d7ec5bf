WITH figures AS (
    SELECT count(*)::DOUBLE AS total_apps, count(DISTINCT genre) AS unique_genres,
           count(DISTINCT developer) AS unique_developers, avg(score) AS avg_score, count(*) FILTER (free) AS free_apps,
           100 * avg(free::INTEGER) AS free_pct, count(*) FILTER (ad_supported) AS ad_supported_apps,
           count(*) FILTER (in_app_purchases) AS iap_apps
    FROM _live
), plain AS (
    SELECT 'kpi' AS panel, label, value FROM figures UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
    UNION ALL
    (SELECT 'top_app', coalesce(left(title, 40), ''), min_installs FROM apps WHERE min_installs IS NOT NULL
     ORDER BY min_installs DESC, app_id LIMIT 1)
    UNION ALL
    (SELECT 'genre', genre, count(*) FROM apps WHERE genre IS NOT NULL GROUP BY genre ORDER BY 3 DESC, 2 LIMIT 20)
    UNION ALL
    SELECT 'content_rating', content_rating, count(*) FROM apps WHERE content_rating IS NOT NULL GROUP BY content_rating
    UNION ALL
    SELECT 'pricing', if(free, 'Free', 'Paid'), count(*) FROM apps WHERE free IS NOT NULL GROUP BY free
    UNION ALL
    SELECT 'installs', label, count(app_id)
    FROM (VALUES ('<1K', 0, 1e3), ('1K–10K', 1e3, 1e4), ('10K–100K', 1e4, 1e5), ('100K–1M', 1e5, 1e6),
                 ('1M–10M', 1e6, 1e7),
                 ('10M–100M', 1e7, 1e8), ('100M+', 1e8, 1e99)) r(label, low, high)
    LEFT JOIN apps ON min_installs >= low AND min_installs < high GROUP BY label
    UNION ALL
    SELECT 'score', label, count(app_id)
    FROM unnest(['0-1', '1-2', '2-3', '3-3.5', '3.5-4', '4-4.5', '4.5-5']) r(label)
    LEFT JOIN _live ON score > split_part(label, '-', 1)::DOUBLE AND score <= split_part(label, '-', 2)::DOUBLE
    GROUP BY label
)
SELECT *, NULL::DOUBLE AS avg_score, NULL::DOUBLE AS avg_installs FROM plain
UNION ALL
(SELECT 'developer', developer, count(*), avg(score), avg(min_installs) FROM _live WHERE developer IS NOT NULL
 GROUP BY developer ORDER BY 3 DESC, 2 LIMIT 15)
