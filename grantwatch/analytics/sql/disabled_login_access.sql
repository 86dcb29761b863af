SELECT instance_id, principal_id, name,
       (SELECT count(*) FROM server_role_members m
        WHERE m.instance_id = p.instance_id AND m.capture = p.capture
          AND m.member_principal_id = p.principal_id) AS server_roles,
       (SELECT count(DISTINCT [lower(rtrim(g.permission_name, ' ')), lower(rtrim(g.class_desc, ' '))])
        FROM server_permissions g
        WHERE g.instance_id = p.instance_id AND g.capture = p.capture
          AND g.grantee_principal_id = p.principal_id) AS server_permissions,
       (SELECT count(DISTINCT u.database_name) FROM database_principals u
        WHERE u.instance_id = p.instance_id AND u.capture = p.capture AND u.sid = p.sid) AS "databases"
FROM server_principals p
WHERE is_disabled AND capture = (SELECT max(capture) FROM server_principals)
