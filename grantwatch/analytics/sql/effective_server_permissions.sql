-- uses: server_role_closure
WITH reached AS (
    SELECT instance_id, capture, principal_id, name, principal_id AS holder, 0 AS depth FROM server_principals
    UNION ALL
    SELECT instance_id, capture, member_principal_id, member_name, role_principal_id, depth FROM server_role_closure
)
SELECT r.instance_id, principal_id, lower(rtrim(g.permission_name, ' ')) AS permission_name,
       lower(rtrim(class_desc, ' ')) AS permission_type, name AS principal_name, min(r.depth) AS depth,
       count(DISTINCT holder) FILTER (r.depth > 0) AS via_roles
FROM reached r
JOIN server_permissions g ON g.instance_id = r.instance_id AND g.capture = r.capture AND g.grantee_principal_id = holder
WHERE r.capture = (SELECT max(capture) FROM server_principals)
GROUP BY ALL
