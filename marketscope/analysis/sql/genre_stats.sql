SELECT * FROM _genres
