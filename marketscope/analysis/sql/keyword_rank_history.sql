WITH crawls AS (
    SELECT *, lag(fetch_id) OVER (PARTITION BY task ORDER BY fetched_at, fetch_id) AS previous_id
    FROM (SELECT *, [coalesce(part, '') FOR part IN [source, country, category, keyword, collection]] AS task
          FROM _fetches WHERE error IS NULL)
), ranks AS (
    SELECT fetch_id, app_id, min(chart_rank) AS chart_rank FROM _sightings GROUP BY ALL
), earlier AS (
    SELECT c.fetch_id, app_id, chart_rank AS previous_rank FROM crawls c JOIN ranks r ON r.fetch_id = c.previous_id
    UNION ALL
    SELECT fetch_id, app_id, min(chart_rank) FROM crawls JOIN (
        SELECT app_id, chart_rank,
               [coalesce(part, '') FOR part IN [source, country, category, keyword, collection]] AS task
        FROM discovery_signals WHERE chart_rank IS NOT NULL) USING (task)
    WHERE previous_id IS NULL GROUP BY ALL
)
SELECT fetch_id, app_id, source, country, category, keyword, collection, fetched_at, chart_rank, previous_rank,
       previous_rank - chart_rank AS rank_change
FROM (FROM ranks FULL JOIN earlier USING (fetch_id, app_id)) JOIN crawls USING (fetch_id)
