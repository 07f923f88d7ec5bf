WITH shares AS (
    SELECT snapshot, genre, 100 * app_count / sum(app_count) OVER (PARTITION BY snapshot) AS pct
    FROM _genres WHERE scope = 'indie'
)
SELECT genre, a.pct AS archive_pct, l.pct AS live_pct, l.pct - a.pct AS delta,
       row_number() OVER (ORDER BY delta DESC, genre) <= 6 AS top_gainer,
       row_number() OVER (ORDER BY delta, genre) <= 6 AS top_loser
FROM shares a JOIN shares l USING (genre)
WHERE a.snapshot = 'archive' AND l.snapshot = 'live'
