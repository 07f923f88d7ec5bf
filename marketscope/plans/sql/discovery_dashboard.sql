WITH figures AS (
    SELECT count(*) AS total_signals, count(DISTINCT app_id) AS unique_apps, count(DISTINCT keyword) AS unique_keywords,
           count(DISTINCT country) AS unique_countries, count(DISTINCT source) AS unique_sources
    FROM discovery_signals
), frequent AS (
    SELECT panel, label, count(*) AS value, row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label) AS rank
    FROM discovery_signals UNPIVOT (label FOR panel IN (keyword, category, country, source)) GROUP BY panel, label
)
SELECT 'kpi' AS panel, name AS label, value FROM (UNPIVOT figures ON COLUMNS(*))
UNION ALL
SELECT panel, label, value FROM frequent WHERE panel = 'source' OR rank <= if(panel = 'keyword', 30, 20)
UNION ALL
SELECT 'top_keyword', coalesce(max(label), 'N/A'), coalesce(max(value), 0) FROM frequent
WHERE panel = 'keyword' AND rank = 1
