-- uses: audit_run_restart
SELECT r.instance_id, r.capture AS id_snap, if(r.capture = 1, 'baseline', 'compared') AS status,
       coalesce(max(row_count) FILTER (table_name = 'server_snapshots'), 0) AS server_grants,
       coalesce(max(row_count) FILTER (table_name = 'database_snapshots'), 0) AS database_grants,
       coalesce(max(row_count) FILTER (table_name = 'audit_history'), 0) AS new_events,
       coalesce(max(row_count) FILTER (table_name = 'server_change_log'), 0) AS server_changes,
       coalesce(max(row_count) FILTER (table_name = 'database_change_log'), 0) AS database_changes,
       new_events + server_changes + database_changes > 0 AS reported
FROM (SELECT DISTINCT instance_id, capture FROM server_principals) r
LEFT JOIN audit_run_restart t ON t.instance_id = r.instance_id AND t.run_id = r.capture
GROUP BY r.instance_id, r.capture
