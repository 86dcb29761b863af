SELECT u.instance_id, u.database_name, u.principal_id, u.name, d.login_name,
       (SELECT count(*) FROM database_role_members m
        WHERE m.instance_id = u.instance_id AND m.capture = u.capture AND m.database_name = u.database_name
          AND m.member_principal_id = u.principal_id) AS roles,
       (SELECT count(*) FROM database_permissions g
        WHERE g.instance_id = u.instance_id AND g.capture = u.capture AND g.database_name = u.database_name
          AND g.grantee_principal_id = u.principal_id) AS permissions
FROM database_principals u LEFT JOIN login_directory d ON d.sid = u.sid
WHERE u.capture = (SELECT max(capture) FROM server_principals) AND u.type_desc <> 'DATABASE_ROLE' AND u.sid IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM server_principals s WHERE s.instance_id = u.instance_id AND s.capture = u.capture AND s.sid = u.sid
  )
