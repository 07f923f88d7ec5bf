SELECT * EXCLUDE (marked_paid),
       coalesce(genre IS NOT NULL AND score > 0 AND min_installs >= 1000, false) AS strict_clean,
       coalesce(genre IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0, false) AS loose_clean
FROM _catalog
