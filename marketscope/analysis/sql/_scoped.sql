-- Every row in scope 'all', and independent ones again in scope 'indie'.
SELECT 'all' AS scope, * FROM _flagged
UNION ALL
SELECT 'indie', * FROM _flagged WHERE is_indie
