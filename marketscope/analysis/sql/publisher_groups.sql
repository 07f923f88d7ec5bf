WITH RECURSIVE named AS (
    SELECT DISTINCT developer_id, developer FROM _catalog WHERE developer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.developer_id AS here, b.developer_id AS there
    FROM named a JOIN named b ON a.developer = b.developer AND a.developer <> ''
), reachable(developer_id, other) AS (
    SELECT developer_id, developer_id FROM named
    UNION
    SELECT developer_id, there FROM reachable JOIN links ON other = here
), members AS (
    SELECT developer_id, min(other) AS group_id FROM reachable GROUP BY developer_id
)
SELECT developer_id, group_id, group_accounts, group_apps
FROM members JOIN (
    SELECT group_id, count(DISTINCT developer_id) AS group_accounts, count(DISTINCT app_id) AS group_apps
    FROM members JOIN _catalog USING (developer_id) GROUP BY group_id
) USING (group_id)
