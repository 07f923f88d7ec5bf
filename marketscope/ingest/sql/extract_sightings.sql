SELECT * FROM _sightings
