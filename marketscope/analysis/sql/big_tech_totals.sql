SELECT snapshot, count(*) AS app_count, count(*) FILTER (word_match) AS big_tech_apps,
       100 * big_tech_apps / app_count AS pct_apps,
       coalesce(100 * sum(min_installs) FILTER (word_match) / nullif(sum(min_installs), 0), 0) AS pct_installs,
       count(*) FILTER (NOT word_match) AS other_apps
FROM _flagged GROUP BY snapshot
