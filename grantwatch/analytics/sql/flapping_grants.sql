-- uses: folded_database_changes
SELECT instance_id, principal_name, login_name, database_name, permission_name, permission_type,
       count(*) FILTER (permission_change = 'GRANT') AS grants,
       count(*) FILTER (permission_change = 'REVOKE') AS revokes,
       min(run_id) AS first_run, max(run_id) AS last_run,
       string_agg(run_id || ':' || permission_change, ',' ORDER BY run_id) AS trail
FROM folded_database_changes
GROUP BY ALL
HAVING count(*) >= 2
