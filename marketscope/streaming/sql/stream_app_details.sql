SELECT f.requested AS app_id, f.genre, f.developer, f.price, l.title, l.min_installs, l.score, l.ratings,
       l.fetched_at AS scraped_at, (SELECT count(*) FROM _daily_figures d WHERE d.app_id = f.requested) AS country_rows
FROM _visits f JOIN _visits l ON f.requested = l.requested AND f.is_first AND l.is_last
