-- uses: server_role_closure, effective_server_permissions
WITH latest AS (SELECT * FROM server_principals WHERE capture = (SELECT max(capture) FROM server_principals)),
held AS (
    SELECT c.instance_id, member_principal_id AS principal_id, lower(rtrim(name, ' ')) AS power, depth > 1 AS inherited
    FROM server_role_closure c
    JOIN latest r ON r.instance_id = c.instance_id AND r.capture = c.capture AND r.principal_id = c.role_principal_id
    WHERE type_desc = 'SERVER_ROLE' AND lower(rtrim(name, ' ')) IN ('securityadmin', 'sysadmin')
    UNION ALL
    SELECT instance_id, principal_id, permission_name, depth > 0
    FROM effective_server_permissions WHERE permission_name = 'control server'
)
SELECT instance_id, principal_id, name, type_desc, is_disabled,
       string_agg(DISTINCT power, ',' ORDER BY power) AS powers, bool_and(inherited) AS only_inherited
FROM latest JOIN held USING (instance_id, principal_id)
WHERE type_desc <> 'SERVER_ROLE'
GROUP BY ALL
