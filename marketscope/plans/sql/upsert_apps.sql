SELECT * EXCLUDE (is_new, is_touched) FROM _upserted
