SELECT * EXCLUDE (baseline_id, requested) FROM _listings
