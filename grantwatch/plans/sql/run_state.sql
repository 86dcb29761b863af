-- uses: server_snapshot, audit_history_load
WITH instances AS (SELECT instance_id FROM server_principals UNION SELECT instance_id FROM audit_events),
snapshots AS (SELECT instance_id, max(id_snap) AS last_id_snap FROM server_snapshot GROUP BY instance_id),
history AS (
    SELECT instance_id, count(*) AS total, max(event_time) AS latest FROM audit_history_load GROUP BY instance_id
)
SELECT instance_id, last_id_snap, last_id_snap - 1 AS previous_id_snap, coalesce(last_id_snap + 1, 1) AS next_id_snap,
       coalesce(last_id_snap >= 2, false) AS comparable, coalesce(total, 0) AS stored_events,
       coalesce(latest - INTERVAL 2 HOUR, TIMESTAMP '1990-01-01 23:59:59') AS high_water_mark
FROM instances LEFT JOIN snapshots USING (instance_id) LEFT JOIN history USING (instance_id)
