-- Each app's newest row in each market, with NaN as null.
SELECT * REPLACE (nullif(price, 'NaN'::DOUBLE) AS price, nullif(score, 'NaN'::DOUBLE) AS score) FROM app_country_stats
QUALIFY row_number() OVER (PARTITION BY app_id, country ORDER BY scrape_date DESC, id DESC) = 1
