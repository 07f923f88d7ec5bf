WITH sizes AS (
    SELECT snapshot, count(DISTINCT genre) AS genre_stats, count(DISTINCT genre) FILTER (is_indie) AS genre_stats_indie,
           count(DISTINCT genre) AS big_tech_share, count(DISTINCT developer_id) AS developer_portfolio,
           count(DISTINCT developer_id) FILTER (is_indie) AS developer_portfolio_indie
    FROM (VALUES ('archive'), ('live')) s(snapshot) LEFT JOIN _flagged USING (snapshot) GROUP BY snapshot
)
SELECT snapshot || '_' || name AS table_name, value AS row_count FROM (UNPIVOT sizes ON COLUMNS(* EXCLUDE (snapshot)))
UNION ALL SELECT 'archive_headline', 1
UNION ALL SELECT 'archive_score_histogram', count(DISTINCT round(score * 10)) FROM _archive WHERE score > 0
UNION ALL SELECT 'archive_release_trend', count(DISTINCT released_year) FROM _archive
    WHERE released_year BETWEEN 2009 AND 2022
UNION ALL SELECT 'archive_paid_prices', count(*) FROM _archive WHERE marked_paid AND price > 0 AND price < 100
UNION ALL SELECT 'live_apps', count(*) FROM apps
UNION ALL SELECT 'live_signals', count(*) FROM discovery_signals
UNION ALL SELECT 'live_country_stats', count(*) FROM app_country_stats
UNION ALL SELECT 'live_opportunity', least(count(*), 10) FROM _genres
    WHERE snapshot = 'live' AND scope = 'indie' AND app_count >= 20
