-- Named independent archive apps with their months since the last update.
SELECT *, CASE WHEN updated_at IS NOT NULL
               THEN least(60, greatest(0, (epoch(DATE '2024-01-01') - epoch(updated_at)) / 86400 / 30)) END
                   AS months_stale
FROM _flagged
WHERE snapshot = 'archive' AND NOT substring_match AND genre IS NOT NULL AND title IS NOT NULL
