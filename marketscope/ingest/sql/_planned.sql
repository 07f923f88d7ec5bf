-- All planned chart and search tasks.
SELECT DISTINCT concat(source, '|', country, '|', category, '|', keyword, '|', collection) AS task_key, *
FROM (
    SELECT 'chart_page' AS source, m.country, term AS category, NULL::VARCHAR AS keyword,
           unnest(['topselling_free', 'topselling_paid', 'topgrossing']) AS collection
    FROM markets m JOIN crawl_terms ON kind = 'category'
    UNION ALL
    SELECT 'search', country, NULL, keyword, NULL FROM _mentions
)
