-- Each landed chart or search fetch once.
SELECT DISTINCT ON (fetch_id) * FROM discovery_fetches
