WITH exported AS (
    SELECT 'server' AS level, * FROM server_permission_states
    UNION ALL BY NAME SELECT 'database' AS level, * FROM database_permission_states
),
states AS (
    SELECT level, instance_id, capture AS run_id, lower(rtrim(database_name, ' ')) AS database_name, grantee_principal_id,
           lower(rtrim(class_desc, ' ')) AS class_desc, lower(rtrim(permission_name, ' ')) AS permission_name,
           lower(rtrim(schema_name, ' ')) AS schema_name, lower(rtrim(object_name, ' ')) AS object_name,
           lower(rtrim(column_name, ' ')) AS column_name,
           arg_min(state_desc, list_position(['DENY', 'GRANT_WITH_GRANT_OPTION', 'GRANT'], state_desc)) AS new_state
    FROM exported WHERE state_desc IN ('DENY', 'GRANT_WITH_GRANT_OPTION', 'GRANT')
    GROUP BY ALL
),
switches AS (
    SELECT *, lag(new_state) OVER permission AS old_state FROM states
    WINDOW permission AS (
        PARTITION BY level, instance_id, database_name, grantee_principal_id, class_desc, permission_name, schema_name,
                     object_name, column_name
        ORDER BY run_id
    )
    QUALIFY lag(run_id) OVER permission = run_id - 1 AND old_state <> new_state
),
principals AS (
    SELECT instance_id, capture, NULL AS place, principal_id, min(name) AS name FROM server_principals GROUP BY ALL
    UNION ALL
    SELECT instance_id, capture, lower(rtrim(database_name, ' ')), principal_id, min(name)
    FROM database_principals GROUP BY ALL
)
SELECT s.* EXCLUDE (old_state, new_state), p.name AS principal_name, old_state, new_state,
       TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * run_id) AS discover_change_date
FROM switches s
LEFT JOIN principals p ON p.instance_id = s.instance_id AND p.capture = s.run_id
 AND p.principal_id = s.grantee_principal_id AND p.place IS NOT DISTINCT FROM s.database_name
