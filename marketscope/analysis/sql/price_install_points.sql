SELECT app_id, title, price, score, min_installs, log10(min_installs + 1) AS log_installs
FROM _archive WHERE marked_paid AND price > 0 AND min_installs >= 0
