WITH quoted AS (
    SELECT app_id, f.country, scrape_date, price, rate_date, units_per_usd, price / units_per_usd AS usd_price
    FROM _latest_figures f LEFT JOIN exchange_rates r
        ON r.country = f.country AND rate_date <= scrape_date AND units_per_usd > 0 AND NOT isnan(units_per_usd)
    WHERE NOT free AND price > 0
    QUALIFY row_number() OVER (PARTITION BY app_id, f.country ORDER BY rate_date DESC, rate_id DESC) = 1
)
SELECT *, count(usd_price) OVER a AS market_count, min(usd_price) OVER a AS min_usd,
       median(usd_price) OVER a AS median_usd, max(usd_price) OVER a AS max_usd, max_usd / min_usd AS spread_ratio,
       usd_price / max(usd_price) FILTER (country = 'us') OVER a AS us_ratio
FROM quoted WINDOW a AS (PARTITION BY app_id)
