-- uses: database_role_routes
WITH held AS (
    SELECT r.instance_id, r.database_name, r.principal_id, r.name AS principal_name,
           lower(rtrim(p.name, ' ')) AS role_name, min(len(visited) - 1)::INT AS depth
    FROM database_role_routes r
    JOIN database_principals p ON p.instance_id = r.instance_id AND p.capture = r.capture
     AND p.database_name = r.database_name AND p.principal_id = r.reached
    WHERE r.reached <> r.principal_id
    GROUP BY ALL
)
SELECT instance_id, database_name, principal_id, principal_name,
       a.role_name AS role_a, a.depth AS depth_a, b.role_name AS role_b, b.depth AS depth_b
FROM held a JOIN held b USING (instance_id, database_name, principal_id, principal_name)
WHERE (a.role_name = 'db_securityadmin' AND b.role_name IN ('db_datawriter', 'db_ddladmin'))
   OR (a.role_name = 'db_ddladmin' AND b.role_name = 'db_backupoperator')
