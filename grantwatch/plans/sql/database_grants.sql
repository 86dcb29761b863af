-- Every database membership and database-wide permission whose principals exist, before equal grants merge.
WITH held AS (
    SELECT m.instance_id, m.capture, m.database_name, m.member_principal_id AS principal_id,
           r.name AS permission_name, r.type_desc AS permission_type
    FROM database_role_members m
    JOIN database_principals r ON r.instance_id = m.instance_id AND r.capture = m.capture
     AND r.database_name = m.database_name AND r.principal_id = m.role_principal_id
    UNION ALL
    SELECT instance_id, capture, database_name, grantee_principal_id, permission_name, class_desc
    FROM database_permissions
    WHERE lower(rtrim(class_desc, ' ')) = 'database'
)
SELECT instance_id, capture AS id_snap, name AS principal_name, login_name AS directory_name,
       coalesce(login_name, 'N/A') AS login_name, database_name, permission_name, permission_type
FROM held
JOIN database_principals USING (instance_id, capture, database_name, principal_id)
LEFT JOIN login_directory USING (sid)
