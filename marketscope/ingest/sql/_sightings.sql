-- One row per app and rank in each fetch.
WITH lists AS (
    SELECT fetch_id, source, CASE source
        WHEN 'search' THEN app_ids[:50]
        WHEN 'chart_page' THEN regexp_extract_all(
            array_to_string(pages, ' '), '(?:/store/apps/details\?id=|\\u003d)(\w+(?:\.\w+)*)', 1) END AS ids
    FROM _fetches
), valid AS (
    FROM (SELECT fetch_id, source, unnest(ids) AS app_id, generate_subscripts(ids, 1) AS place FROM lists)
    WHERE regexp_full_match(app_id, '[A-Za-z]\w*(\.[A-Za-z]\w*)+')
), ranked AS (
    SELECT fetch_id, place AS chart_rank, app_id FROM valid WHERE source = 'search'
    UNION ALL
    SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY min(place)) AS chart_rank, app_id
    FROM valid WHERE source = 'chart_page' GROUP BY fetch_id, app_id QUALIFY chart_rank <= 200
)
SELECT fetch_id, chart_rank::INTEGER AS chart_rank, app_id, source, country, category, keyword, collection, fetched_at
FROM ranked JOIN _fetches USING (fetch_id)
