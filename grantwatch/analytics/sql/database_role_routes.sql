-- In the latest capture, every loop-free route from a database principal to itself or to a role that it holds.
WITH RECURSIVE routes AS (
    SELECT instance_id, capture, database_name, principal_id, name, principal_id AS reached, [principal_id] AS visited
    FROM database_principals WHERE capture = (SELECT max(capture) FROM database_principals)
    UNION ALL
    SELECT r.instance_id, r.capture, r.database_name, r.principal_id, r.name, p.principal_id,
           list_append(r.visited, p.principal_id)
    FROM routes r
    JOIN database_role_members m ON m.instance_id = r.instance_id AND m.capture = r.capture
     AND m.database_name = r.database_name AND m.member_principal_id = r.reached
    JOIN database_principals p ON p.instance_id = r.instance_id AND p.capture = r.capture
     AND p.database_name = r.database_name AND p.principal_id = m.role_principal_id
    WHERE NOT list_contains(r.visited, p.principal_id)
)
SELECT * FROM routes
