WITH RECURSIVE principals AS (
    SELECT * FROM server_principals WHERE capture = (SELECT max(capture) FROM server_principals)
),
granted AS (
    SELECT instance_id, principal_id, lower(rtrim(permission_name, ' ')) AS permission,
           lower(rtrim(class_desc, ' ')) AS class, lower(rtrim(object_name, ' ')) AS login
    FROM server_permission_states s JOIN principals p USING (instance_id, capture)
    WHERE grantee_principal_id = principal_id AND state_desc IN ('GRANT', 'GRANT_WITH_GRANT_OPTION')
),
administrators AS (
    SELECT instance_id, principal_id AS reached FROM principals WHERE lower(rtrim(name, ' ')) = 'sysadmin'
    UNION SELECT instance_id, principal_id FROM granted WHERE permission = 'control server'
),
steps AS (
    SELECT instance_id, member_principal_id AS source, principal_id AS target, 0 AS cost
    FROM server_role_members JOIN principals USING (instance_id, capture) WHERE role_principal_id = principal_id
    UNION
    SELECT instance_id, g.principal_id, p.principal_id, 1
    FROM granted g JOIN principals p USING (instance_id)
    WHERE permission = 'impersonate' AND class = 'server_principal' AND login = lower(rtrim(p.name, ' '))
),
routes AS (
    SELECT instance_id, principal_id, name, principal_id AS reached, 0 AS impersonations,
           NULL::BIGINT AS first_target_id, [principal_id] AS visited
    FROM principals WHERE type_desc <> 'SERVER_ROLE'
    UNION ALL
    SELECT r.instance_id, principal_id, name, target, impersonations + cost,
           coalesce(first_target_id, if(cost = 1, target, NULL)), list_append(visited, target)
    FROM routes r JOIN steps s ON s.instance_id = r.instance_id AND s.source = r.reached
    WHERE NOT list_contains(visited, target)
)
SELECT instance_id, principal_id, name, impersonations, first_target_id
FROM routes JOIN administrators USING (instance_id, reached)
QUALIFY row_number() OVER (PARTITION BY instance_id, principal_id ORDER BY impersonations, first_target_id) = 1
    AND impersonations > 0
