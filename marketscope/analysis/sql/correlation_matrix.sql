WITH features AS MATERIALIZED (
    SELECT row_number() OVER () AS listing, min_installs::DOUBLE AS min_installs, if(score > 0, score, NULL) AS score,
           ratings, reviews, price, screenshot_count AS len_screenshots, 2024 - released_year AS app_age,
           log10(if(min_installs >= 0, min_installs + 1, NULL)) AS log_installs,
           log10(if(ratings >= 0, ratings + 1, NULL)) AS log_ratings,
           log10(if(reviews >= 0, reviews + 1, NULL)) AS log_reviews
    FROM _archive
), measured AS (
    -- One listing without values keeps every pair in the result.
    FROM (FROM features UNION ALL BY NAME SELECT 0 AS listing)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (listing))))
), pairs AS (
    SELECT a.name AS feature_a, b.name AS feature_b, count(a.value + b.value) AS pair_count,
           nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
    FROM measured a JOIN measured b ON a.listing = b.listing AND a.name <> b.name GROUP BY ALL
)
SELECT *, feature_a = 'min_installs' AND r IS NOT NULL
          AND row_number() OVER (PARTITION BY feature_a ORDER BY abs(r) DESC, feature_b) <= 8 AS top_for_installs
FROM pairs
