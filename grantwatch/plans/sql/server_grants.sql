-- Every server membership and permission whose principals exist, before equal grants merge.
WITH held AS (
    SELECT p.*, r.is_disabled AS shown_disabled, r.name AS permission_name, r.type_desc AS permission_type
    FROM server_role_members m
    JOIN server_principals r
      ON r.instance_id = m.instance_id AND r.capture = m.capture AND r.principal_id = m.role_principal_id
    JOIN server_principals p
      ON p.instance_id = m.instance_id AND p.capture = m.capture AND p.principal_id = m.member_principal_id
    UNION ALL
    SELECT p.*, p.is_disabled, g.permission_name, g.class_desc
    FROM server_permissions g
    JOIN server_principals p
      ON p.instance_id = g.instance_id AND p.capture = g.capture AND p.principal_id = g.grantee_principal_id
)
SELECT instance_id, capture AS id_snap, name AS principal_name, login_name, type_desc AS login_type,
       shown_disabled AS is_disabled, permission_name, permission_type, create_date, modify_date
FROM held LEFT JOIN login_directory USING (sid)
