SELECT * FROM _portfolios
