-- The app table after those visits, marking new and touched apps.
WITH saved AS (
    SELECT *, false AS is_new FROM apps
    UNION ALL BY NAME
    SELECT requested AS app_id, true AS is_new,
           * EXCLUDE (fetch_id, country, fetched_at, baseline_id, requested, app_id, is_first, is_last)
    FROM _visits WHERE is_first AND requested NOT IN (SELECT app_id FROM apps)
), latest AS (FROM _visits WHERE is_last)
SELECT s.* REPLACE (l.title AS title, l.installs AS installs, l.min_installs AS min_installs,
                    l.max_installs AS max_installs, l.score AS score, l.ratings AS ratings, l.reviews AS reviews,
                    l.fetched_at AS scraped_at), true AS is_touched
FROM saved s JOIN latest l ON s.app_id = l.requested
UNION ALL
SELECT *, false FROM saved WHERE app_id NOT IN (SELECT requested FROM latest)
