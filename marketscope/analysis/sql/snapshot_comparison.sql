WITH figures AS (
    SELECT snapshot, count(app_id) AS app_count, count(DISTINCT developer_id) AS developer_count,
           count(DISTINCT genre) AS genre_count, 100 * avg(free::INTEGER) AS pct_free, 100 - pct_free AS pct_paid,
           100 * avg(contains_ads::INTEGER) AS pct_ads, 100 * avg(in_app_purchases::INTEGER) AS pct_iap,
           avg(score) AS avg_score, median(score) AS median_score, avg(score) FILTER (score > 0) AS rated_avg_score,
           median(min_installs::DOUBLE) AS median_installs, coalesce(sum(min_installs), 0)::BIGINT AS total_installs,
           min(released_year) AS first_year, max(released_year) AS last_year
    FROM (VALUES ('archive'), ('live')) s(snapshot) LEFT JOIN _catalog USING (snapshot)
    GROUP BY snapshot
)
SELECT *, CASE WHEN snapshot = 'archive' THEN NULL
               WHEN avg_score > (SELECT avg_score FROM figures WHERE snapshot = 'archive') THEN 'risen'
               ELSE 'fallen' END AS score_direction
FROM figures
