-- Popular but poorly rated independent apps.
SELECT *, log10(min_installs + 1) * (4 - score) AS clone_score
FROM _screenable WHERE min_installs >= 100000 AND score > 1 AND score < 3.5
