WITH ids(source_table, column_name, instance_id, capture, database_name, principal_id) AS (
    SELECT 'server_role_members', 'role_principal_id', instance_id, capture, NULL, role_principal_id
    FROM server_role_members
    UNION ALL
    SELECT 'server_role_members', 'member_principal_id', instance_id, capture, NULL, member_principal_id
    FROM server_role_members
    UNION ALL
    SELECT 'server_permissions', 'grantee_principal_id', instance_id, capture, NULL, grantee_principal_id
    FROM server_permissions
    UNION ALL
    SELECT 'server_permissions', 'grantor_principal_id', instance_id, capture, NULL, grantor_principal_id
    FROM server_permissions
    UNION ALL
    SELECT 'database_role_members', 'role_principal_id', instance_id, capture, database_name, role_principal_id
    FROM database_role_members
    UNION ALL
    SELECT 'database_role_members', 'member_principal_id', instance_id, capture, database_name, member_principal_id
    FROM database_role_members
    UNION ALL
    SELECT 'database_permissions', 'grantee_principal_id', instance_id, capture, database_name, grantee_principal_id
    FROM database_permissions
),
known AS (
    SELECT instance_id, capture, database_name, principal_id FROM database_principals
    UNION ALL
    SELECT instance_id, capture, NULL, principal_id FROM server_principals
)
SELECT i.*, count(*) AS row_count
FROM ids i ANTI JOIN known k ON k.instance_id = i.instance_id AND k.capture = i.capture
 AND k.principal_id = i.principal_id AND k.database_name IS NOT DISTINCT FROM i.database_name
GROUP BY ALL
