WITH dated AS (
    SELECT *, timezone('UTC', fetched_at)::DATE AS fetch_date FROM _payloads
), timed AS (
    SELECT b.fetch_date, (epoch_us(max(m.fetched_at)) - epoch_us(b.fetched_at)) / 1e6 AS seconds
    FROM dated b JOIN dated m ON m.baseline_id = b.fetch_id
    WHERE b.baseline_id IS NULL GROUP BY b.fetch_id, b.fetched_at, b.fetch_date
), days AS (
    SELECT fetch_date, count(*) AS request_count, count(error) AS error_count,
           count(*) FILTER (contains(error, '429')) AS throttled_count,
           (SELECT count(*) FROM app_queue q WHERE status IN ('pending', 'failed') AND NOT EXISTS (
                FROM dated b WHERE b.app_id = q.app_id AND b.baseline_id IS NULL AND b.doc IS NOT NULL
                               AND b.fetch_date <= d.fetch_date)) AS remaining_apps,
           (SELECT avg(seconds) FROM timed t WHERE t.fetch_date <= d.fetch_date) AS seconds_per_app
    FROM dated d GROUP BY fetch_date
)
SELECT * EXCLUDE (seconds_per_app), remaining_apps * (SELECT count(*) FROM markets) AS remaining_requests,
       seconds_per_app, remaining_apps * seconds_per_app / 86400 AS days_left,
       1.2 * days_left AS delayed_low, 1.5 * days_left AS delayed_high
FROM days
