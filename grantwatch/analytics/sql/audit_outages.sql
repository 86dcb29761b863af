-- uses: unaudited_database_changes, server_change_attribution
WITH switches AS (
    SELECT instance_id, event_time + INTERVAL 2 HOUR AS switched_at, new_state,
           min(session_server_principal_name) AS switched_by
    FROM audit_switches WHERE succeeded AND new_state IN ('ON', 'OFF')
    GROUP BY ALL
),
effective AS (
    SELECT * FROM switches
    QUALIFY new_state <> lag(new_state, 1, 'ON') OVER (PARTITION BY instance_id ORDER BY switched_at, new_state)
),
outages AS (
    SELECT instance_id, switched_at AS off_at,
           lead(switched_at) OVER (PARTITION BY instance_id ORDER BY switched_at, new_state) AS on_at,
           switched_by AS switched_off_by
    FROM effective QUALIFY new_state = 'OFF'
),
changes AS (
    SELECT instance_id, 'database' AS level, run_id, permission_change, database_name, principal_name, login_name,
           permission_name
    FROM unaudited_database_changes
    UNION ALL
    SELECT instance_id, 'server', run_id, permission_change, NULL, NULL, login_name, permission_name
    FROM server_change_attribution WHERE evidence = 0
)
SELECT o.*, c.* EXCLUDE (instance_id)
FROM outages o
LEFT JOIN changes c ON c.instance_id = o.instance_id AND off_at < TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * run_id)
 AND coalesce(on_at, TIMESTAMP '9999-12-31') > TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * (run_id - 1))
