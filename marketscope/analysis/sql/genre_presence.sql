SELECT genre, count(*) FILTER (snapshot = 'archive') AS archive_apps, count(*) FILTER (snapshot = 'live') AS live_apps
FROM _catalog WHERE genre IS NOT NULL GROUP BY genre
