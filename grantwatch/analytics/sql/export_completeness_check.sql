WITH delivered AS (
    SELECT instance_id, capture, 'server_principals' AS source_table FROM server_principals
    UNION ALL SELECT instance_id, capture, 'server_role_members' FROM server_role_members
    UNION ALL SELECT instance_id, capture, 'server_permissions' FROM server_permissions
    UNION ALL SELECT instance_id, capture, 'database_principals' FROM database_principals
    UNION ALL SELECT instance_id, capture, 'database_role_members' FROM database_role_members
    UNION ALL SELECT instance_id, capture, 'database_permissions' FROM database_permissions
    UNION ALL SELECT instance_id, capture, 'audit_targets' FROM audit_targets
    UNION ALL SELECT instance_id, capture, 'audit_events' FROM audit_events
),
sizes AS (SELECT *, count(*) AS size FROM delivered GROUP BY ALL)
SELECT earlier.instance_id, earlier.capture + 1 AS capture, earlier.source_table, earlier.size AS previous_rows,
       coalesce(later.size, 0) AS row_count,
       CASE WHEN later.size > 0 THEN 'shrunk'
            WHEN EXISTS (FROM sizes s WHERE s.instance_id = earlier.instance_id AND s.capture = earlier.capture + 1)
            THEN 'missing' ELSE 'instance_absent' END AS finding
FROM sizes earlier
LEFT JOIN sizes later ON later.instance_id = earlier.instance_id AND later.source_table = earlier.source_table
 AND later.capture = earlier.capture + 1
WHERE earlier.capture < (SELECT max(capture) FROM server_principals) AND 2 * coalesce(later.size, 0) < earlier.size
