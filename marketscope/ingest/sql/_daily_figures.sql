-- The earliest market fetch of those visits per app, country and day.
SELECT requested AS app_id, country, timezone('UTC', fetched_at)::DATE AS scrape_date,
       installs, min_installs, score, ratings, reviews, price, free, fetched_at AS scraped_at
FROM _listings WHERE baseline_id IN (SELECT fetch_id FROM _visits)
QUALIFY row_number() OVER (PARTITION BY requested, country, scrape_date ORDER BY fetched_at, fetch_id) = 1
