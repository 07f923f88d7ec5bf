-- Baselines with enough installs, marking each app's first and last.
SELECT *, row_number() OVER (PARTITION BY requested ORDER BY fetched_at, fetch_id) = 1 AS is_first,
       row_number() OVER (PARTITION BY requested ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_last
FROM _listings WHERE baseline_id IS NULL AND min_installs >= 100000
