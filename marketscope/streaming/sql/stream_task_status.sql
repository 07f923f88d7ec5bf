SELECT source, country, count(*) FILTER (done) AS done_tasks, count(*) FILTER (NOT done) AS failed_tasks,
       sum(fetches)::BIGINT AS fetch_count, sum(errors)::BIGINT AS error_count, max(latest) AS last_fetched_at
FROM (
    SELECT source, country, bool_or(error IS NULL) AS done, count(*) AS fetches, count(error) AS errors,
           max(fetched_at) AS latest
    FROM _fetches GROUP BY source, country, coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, '')
)
GROUP BY source, country
