WITH kept AS (
    SELECT genre, country, s.min_installs FROM app_country_stats s JOIN apps USING (app_id)
    WHERE s.min_installs IS NOT NULL AND genre IS NOT NULL
), grid AS (
    SELECT genre, unnest((SELECT list(DISTINCT country) FROM kept)) AS country
    FROM _live_genres WHERE size_rank <= 15 AND genre IN (SELECT genre FROM kept)
)
SELECT genre, country, count(min_installs) AS row_count, coalesce(median(min_installs::DOUBLE), 0) AS median_installs,
       log10(if(median_installs > -1, median_installs + 1, NULL)) AS log_installs
FROM grid LEFT JOIN kept USING (genre, country) GROUP BY genre, country
