WITH sorted AS (
    SELECT snapshot, scope, row_number() OVER w - 1 AS i,
           sum(total_installs) OVER w
               / nullif(sum(total_installs) OVER (PARTITION BY snapshot, scope), 0) AS install_share
    FROM _portfolios WHERE total_installs >= 0
    WINDOW w AS (PARTITION BY snapshot, scope ORDER BY total_installs, developer_id)
), points AS (
    SELECT *, point * (n - 1) // 1999 AS i
    FROM (SELECT snapshot, scope, count(*) AS n, unnest(range(2000)) AS point FROM sorted GROUP BY snapshot, scope)
)
SELECT snapshot, scope, point::INTEGER AS point, if(n = 1, 0, i / (n - 1)) AS developer_share, install_share
FROM points JOIN sorted USING (snapshot, scope, i)
