SELECT app_id, country, scrape_date, installs, min_installs, score, ratings, reviews, price, free, scraped_at,
       false AS is_new
FROM app_country_stats
UNION ALL
SELECT *, true FROM _daily_figures ANTI JOIN app_country_stats USING (app_id, country, scrape_date)
