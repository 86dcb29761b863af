-- uses: server_snapshot, database_snapshot, audit_history_load, server_change_log, database_change_log
WITH stored AS (
    SELECT 'server_snapshots' AS table_name, instance_id, id_snap AS run_id FROM server_snapshot
    UNION ALL SELECT 'database_snapshots', instance_id, id_snap FROM database_snapshot
    UNION ALL SELECT 'audit_history', instance_id, id_snap FROM audit_history_load
    UNION ALL SELECT 'server_change_log', instance_id, run_id FROM server_change_log
    UNION ALL SELECT 'database_change_log', instance_id, run_id FROM database_change_log
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY table_name, instance_id ORDER BY run_id) AS id FROM stored)
SELECT table_name, instance_id, run_id, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM numbered
GROUP BY table_name, instance_id, run_id
