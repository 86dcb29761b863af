-- uses: server_snapshot, folded_database_snapshot
WITH held AS (
    SELECT instance_id, id_snap, login_name, database_name FROM folded_database_snapshot
    UNION ALL
    SELECT instance_id, id_snap, lower(rtrim(login_name, ' ')), NULL FROM server_snapshot
)
SELECT login_name, count(*) - count(database_name) AS server_grants, count(database_name) AS database_grants,
       count(DISTINCT instance_id) AS instances, count(DISTINCT instance_id || '/' || database_name) AS "databases",
       rank() OVER (ORDER BY count(*) DESC) AS access_rank
FROM held
WHERE id_snap = (SELECT max(capture) FROM server_principals) AND login_name <> 'n/a'
GROUP BY login_name
