-- The live part of the catalog.
SELECT * FROM _catalog WHERE snapshot = 'live'
