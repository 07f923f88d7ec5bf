WITH typed AS (
    SELECT developer, if(score > 0, score, NULL) AS rated,
           log10(if(min_installs >= 0, min_installs + 1, NULL)) AS installs,
           CASE WHEN app_count = 1 THEN 'Single-App (1)' WHEN app_count <= 5 THEN 'Boutique (2-5)'
                WHEN app_count <= 20 THEN 'Studio (6-20)' ELSE 'Factory (20+)' END AS developer_type
    FROM _archive JOIN _names USING (developer)
)
SELECT developer_type, count(DISTINCT developer) AS developer_count, count(*) AS app_count,
       quantile_cont(rated, 0.25) AS score_q1, median(rated) AS score_median, quantile_cont(rated, 0.75) AS score_q3,
       quantile_cont(installs, 0.25) AS log_installs_q1, median(installs) AS log_installs_median,
       quantile_cont(installs, 0.75) AS log_installs_q3
FROM typed GROUP BY developer_type
