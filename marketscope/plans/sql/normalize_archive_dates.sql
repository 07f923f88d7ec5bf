WITH readable AS (
    SELECT text, if(text LIKE '%-%', 'iso', 'month_name') AS format,
           try_strptime(text, ['%Y-%m-%d', '%b %d, %Y'])::DATE AS day
    FROM (SELECT date_updated AS text FROM archive_apps UNION SELECT date_released FROM archive_apps)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d|[A-Z][a-z]{2} \d\d?, \d{4}') AND year(day) >= 1
)
SELECT app_id, date_updated, coalesce(u.format, if(date_updated <> '', 'unreadable', 'missing')) AS updated_format,
       u.day AS updated_on, r.day AS released_on,
       if(u.day IS NULL, NULL, least(greatest((DATE '2024-01-01' - u.day) / 30, 0), 60)) AS months_stale
FROM archive_apps LEFT JOIN readable u ON u.text = date_updated LEFT JOIN readable r ON r.text = date_released
