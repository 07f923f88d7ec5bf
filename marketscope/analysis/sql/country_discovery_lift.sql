SELECT *, country_share / overall_share AS lift
FROM (
    SELECT country, genre, count(*) AS signal_count,
           count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share,
           sum(count(*)) OVER (PARTITION BY genre) / sum(count(*)) OVER () AS overall_share
    FROM discovery_signals JOIN apps USING (app_id) WHERE country IS NOT NULL AND genre IS NOT NULL
    GROUP BY country, genre
)
