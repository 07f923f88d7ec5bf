-- Sightings and their first and last time per app.
SELECT app_id, count(*) AS sighting_count, count(*) FILTER (source = 'chart_page') AS chart_sightings,
       min(fetched_at) AS first_discovered_at, max(fetched_at) AS last_discovered_at
FROM _sightings GROUP BY app_id
