SELECT * FROM _outcomes
