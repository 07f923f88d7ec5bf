SELECT * FROM _sighting_counts
