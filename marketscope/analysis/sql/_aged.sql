-- Dated live apps with their age in days at the newest update.
SELECT *, floor((max(epoch(updated_at)) OVER () - epoch(updated_at)) / 86400) AS age
FROM _live WHERE updated_at IS NOT NULL
