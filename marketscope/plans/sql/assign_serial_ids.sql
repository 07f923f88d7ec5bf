SELECT 'discovery_signals' AS table_name, signal_key AS row_key, discovered_at AS first_seen,
       (SELECT greatest(max(id), 0) FROM discovery_signals)
           + row_number() OVER (ORDER BY discovered_at, signal_key) AS serial_id
FROM _new_signals
UNION ALL
SELECT 'app_country_stats', concat_ws('|', app_id, country, scrape_date), scraped_at,
       (SELECT greatest(max(id), 0) FROM app_country_stats) + row_number() OVER (ORDER BY scraped_at, app_id, country)
FROM _daily_figures ANTI JOIN app_country_stats USING (app_id, country, scrape_date)
