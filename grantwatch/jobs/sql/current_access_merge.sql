-- uses: folded_database_snapshot, folded_database_changes
WITH steps AS (
    SELECT * EXCLUDE (id_snap), 1 AS run_id, 'GRANT' AS permission_change
    FROM folded_database_snapshot WHERE id_snap = 1
    UNION ALL BY NAME
    SELECT * FROM folded_database_changes
)
SELECT instance_id, principal_name, login_name, database_name, permission_name, permission_type,
       max(run_id) AS since_run
FROM steps
GROUP BY ALL
HAVING arg_max(permission_change, run_id) = 'GRANT'
