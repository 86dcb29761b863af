-- uses: audit_run_restart
SELECT table_name, instance_id, run_id,
       if(run_id IN (SELECT DISTINCT capture FROM server_principals ORDER BY capture DESC LIMIT 2), 'live', 'archive')
           AS place,
       row_count, first_id, last_id
FROM audit_run_restart
