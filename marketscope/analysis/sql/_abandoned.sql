-- Popular independent apps without an update for two years.
SELECT *, log10(min_installs + 1) * months_stale AS stale_score
FROM _screenable WHERE min_installs >= 500000 AND score >= 3 AND months_stale >= 24
