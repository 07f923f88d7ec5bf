WITH buckets AS (
    SELECT snapshot, min_installs, count(*) AS app_count, sum(count(*)) OVER (PARTITION BY snapshot) AS all_apps,
           CASE WHEN min_installs >= 100000 THEN 'at_or_above' WHEN min_installs < 100000 THEN 'below'
                ELSE 'missing' END AS coverage
    FROM _catalog GROUP BY snapshot, min_installs
)
SELECT snapshot, coalesce(min_installs::VARCHAR, 'missing') AS bucket, min_installs, app_count,
       100 * app_count / all_apps AS pct,
       100 * (SELECT sum(app_count) FROM buckets o WHERE o.snapshot = b.snapshot AND o.min_installs >= b.min_installs)
           / all_apps AS pct_at_least,
       coalesce(min_installs = (SELECT min_installs FROM buckets o
           WHERE o.snapshot = b.snapshot AND min_installs IS NOT NULL
                                ORDER BY app_count DESC, min_installs LIMIT 1), false) AS is_modal,
       coverage, sum(app_count) OVER (PARTITION BY snapshot, coverage)::BIGINT AS coverage_count
FROM buckets b
