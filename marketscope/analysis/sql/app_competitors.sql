WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY app_id) AS lists
    FROM (SELECT DISTINCT app_id,
                 [coalesce(part, '') FOR part IN [source, country, category, keyword, collection]] AS list
          FROM discovery_signals WHERE category IS NOT NULL OR keyword IS NOT NULL)
), pairs AS (
    SELECT a.app_id, b.app_id AS rival_id, count(*) AS shared_lists,
           count(*) / (a.lists + b.lists - count(*)) AS similarity
    FROM members a JOIN members b ON a.list = b.list AND a.app_id <> b.app_id GROUP BY 1, 2, a.lists, b.lists
)
SELECT p.app_id, row_number() OVER w::INTEGER AS rank, rival_id, shared_lists, similarity,
       title AS rival_title, min_installs AS rival_installs, score AS rival_score
FROM pairs p LEFT JOIN _live l ON l.app_id = rival_id
WINDOW w AS (PARTITION BY p.app_id ORDER BY similarity DESC, shared_lists DESC, rival_id) QUALIFY rank <= 10
