SELECT *, row_number() OVER (PARTITION BY snapshot ORDER BY pct_installs DESC, genre)::INTEGER AS rank
FROM (
    SELECT snapshot, genre, count(*) AS app_count, count(*) FILTER (word_match) AS big_tech_apps,
           100 * big_tech_apps / app_count AS pct_apps,
           coalesce(100 * sum(min_installs) FILTER (word_match) / nullif(sum(min_installs), 0), 0) AS pct_installs
    FROM _flagged WHERE genre IS NOT NULL GROUP BY snapshot, genre
)
