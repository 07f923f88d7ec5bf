-- The archive's part of the catalog.
SELECT * FROM _catalog WHERE snapshot = 'archive'
