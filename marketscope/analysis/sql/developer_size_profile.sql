SELECT size_rule, count(developer) AS developer_count,
       100 * developer_count / nullif((SELECT count(*) FROM _names), 0) AS pct,
       (SELECT count(*) FROM _names) AS total_developers,
       (SELECT nullif(corr(app_count, avg_score), 'NaN'::DOUBLE) FROM _names) AS size_score_r
FROM (VALUES ('=1', 1, 1), ('>=10', 10, NULL), ('>1', 2, NULL), ('>2', 3, NULL), ('>5', 6, NULL), ('>10', 11, NULL),
             ('>20', 21, NULL), ('>50', 51, NULL), ('>100', 101, NULL)) r(size_rule, fewest, most)
LEFT JOIN _names ON app_count >= fewest AND coalesce(app_count <= most, true)
GROUP BY size_rule
