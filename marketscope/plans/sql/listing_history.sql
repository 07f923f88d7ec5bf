WITH observed AS (
    SELECT app_id, scraped_at AS seen_at, NULL AS fetch_id, title, developer, genre,
           nullif(price, 'NaN'::DOUBLE) AS price, min_installs
    FROM apps
    UNION ALL
    SELECT requested, fetched_at, fetch_id, title, developer, genre, price, min_installs
    FROM _listings WHERE baseline_id IS NULL
), compared AS (
    SELECT *, row_number() OVER own AS position, count(*) OVER (PARTITION BY app_id) AS observations,
           list_filter([
               if(title IS DISTINCT FROM lag(title) OVER own, 'title', NULL),
               if(developer IS DISTINCT FROM lag(developer) OVER own, 'developer', NULL),
               if(genre IS DISTINCT FROM lag(genre) OVER own, 'genre', NULL),
               if(price IS DISTINCT FROM lag(price) OVER own, 'price', NULL),
               if(min_installs IS DISTINCT FROM lag(min_installs) OVER own, 'min_installs', NULL)
           ], lambda name: name IS NOT NULL) AS differing
    FROM observed WINDOW own AS (PARTITION BY app_id ORDER BY seen_at NULLS FIRST, fetch_id NULLS FIRST)
)
SELECT app_id, (row_number() OVER own)::INT AS period_no, seen_at AS valid_from, lead(seen_at) OVER own AS valid_to,
       title, developer, genre, price, min_installs,
       coalesce(lead(position) OVER own, observations + 1) - position AS observation_count,
       if(position = 1, [], differing) AS changed_columns
FROM compared WHERE position = 1 OR differing <> []
WINDOW own AS (PARTITION BY app_id ORDER BY position)
