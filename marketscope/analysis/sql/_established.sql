-- Independent apps, by the substring rule, that pass the strict cleaning.
SELECT * FROM _flagged WHERE NOT substring_match AND genre IS NOT NULL AND score > 0 AND min_installs >= 1000
