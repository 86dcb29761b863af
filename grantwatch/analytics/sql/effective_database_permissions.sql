-- uses: database_role_routes
SELECT r.instance_id, r.database_name, r.principal_id, lower(rtrim(g.permission_name, ' ')) AS permission_name,
       r.name AS principal_name, min(len(visited) - 1)::INT AS depth,
       count(DISTINCT reached) FILTER (reached <> r.principal_id) AS via_roles
FROM database_role_routes r
JOIN database_permissions g ON g.instance_id = r.instance_id AND g.capture = r.capture
 AND g.database_name = r.database_name AND g.grantee_principal_id = r.reached
WHERE lower(rtrim(g.class_desc, ' ')) = 'database'
GROUP BY ALL
