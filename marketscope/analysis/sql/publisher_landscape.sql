SELECT developer_id, min(developer) AS developer, count(*) AS app_count, sum(min_installs)::BIGINT AS total_installs,
       avg(score) AS avg_score,
       CASE WHEN bool_or(word_match) THEN 'giant' WHEN count(*) > 1 THEN 'multi_app_indie'
            ELSE 'solo_indie' END AS segment
FROM _flagged WHERE snapshot = 'live' AND developer_id IS NOT NULL
GROUP BY developer_id HAVING avg_score IS NOT NULL AND total_installs > 0
