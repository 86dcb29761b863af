WITH RECURSIVE steps AS (
    SELECT m.*, p.name AS member_name, r.name AS role_name
    FROM server_role_members m
    JOIN server_principals p
      ON p.instance_id = m.instance_id AND p.capture = m.capture AND p.principal_id = m.member_principal_id
    JOIN server_principals r
      ON r.instance_id = m.instance_id AND r.capture = m.capture AND r.principal_id = m.role_principal_id
    WHERE m.member_principal_id <> m.role_principal_id
),
routes AS (
    SELECT instance_id, capture, member_principal_id, role_principal_id, member_name, role_name,
           [member_principal_id, role_principal_id] AS visited
    FROM steps
    UNION ALL
    SELECT r.instance_id, r.capture, r.member_principal_id, s.role_principal_id, r.member_name, s.role_name,
           list_append(r.visited, s.role_principal_id)
    FROM routes r
    JOIN steps s ON s.instance_id = r.instance_id AND s.capture = r.capture
      AND s.member_principal_id = r.role_principal_id
    WHERE NOT list_contains(r.visited, s.role_principal_id)
)
SELECT * EXCLUDE (visited), min(len(visited) - 1)::INT AS depth FROM routes GROUP BY ALL
