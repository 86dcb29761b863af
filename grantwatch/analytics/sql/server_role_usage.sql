-- uses: server_role_closure
SELECT r.instance_id, r.principal_id, r.name, count(*) FILTER (c.depth = 1) AS direct_members,
       count(*) FILTER (m.type_desc <> 'SERVER_ROLE') AS logins,
       count(*) FILTER (m.type_desc <> 'SERVER_ROLE' AND NOT coalesce(m.is_disabled, false)) AS enabled_logins
FROM server_principals r
LEFT JOIN server_role_closure c
  ON c.instance_id = r.instance_id AND c.capture = r.capture AND c.role_principal_id = r.principal_id
LEFT JOIN server_principals m
  ON m.instance_id = c.instance_id AND m.capture = c.capture AND m.principal_id = c.member_principal_id
WHERE r.type_desc = 'SERVER_ROLE' AND r.capture = (SELECT max(capture) FROM server_principals)
GROUP BY r.instance_id, r.principal_id, r.name
