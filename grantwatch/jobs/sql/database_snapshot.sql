-- uses: database_grants
SELECT instance_id, id_snap, min(g.principal_name) AS principal_name, min(g.login_name) AS login_name,
       min(g.database_name) AS database_name, min(g.permission_name) AS permission_name,
       min(g.permission_type) AS permission_type
FROM database_grants g
GROUP BY instance_id, id_snap, lower(rtrim(g.principal_name, ' ')), lower(rtrim(g.login_name, ' ')),
         lower(rtrim(g.database_name, ' ')), lower(rtrim(g.permission_name, ' ')), lower(rtrim(g.permission_type, ' '))
