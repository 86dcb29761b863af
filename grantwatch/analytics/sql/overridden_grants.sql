-- uses: database_role_routes
WITH held AS (
    SELECT DISTINCT r.instance_id, r.database_name, r.principal_id, r.name, s.grantee_principal_id AS holder, state_desc,
           lower(rtrim(permission_name, ' ')) AS permission_name, lower(rtrim(schema_name, ' ')) AS schema_name,
           lower(rtrim(object_name, ' ')) AS object_name, lower(rtrim(column_name, ' ')) AS column_name
    FROM database_role_routes r
    JOIN database_permission_states s ON s.instance_id = r.instance_id AND s.capture = r.capture
     AND s.database_name = r.database_name AND s.grantee_principal_id = r.reached
    WHERE lower(rtrim(class_desc, ' ')) IN ('database', 'schema', 'object_or_column')
)
SELECT instance_id, database_name, principal_id, permission_name, g.schema_name, g.object_name, g.column_name,
       g.name AS principal_name, min(g.holder) AS granted_through, min(d.holder) AS denied_through
FROM held g JOIN held d USING (instance_id, database_name, principal_id, permission_name)
WHERE g.state_desc IN ('GRANT', 'GRANT_WITH_GRANT_OPTION') AND d.state_desc = 'DENY'
  AND (d.schema_name IS NULL OR d.schema_name = g.schema_name)
  AND (d.object_name IS NULL OR d.object_name = g.object_name)
  AND (d.column_name IS NULL OR d.column_name = g.column_name)
GROUP BY ALL
