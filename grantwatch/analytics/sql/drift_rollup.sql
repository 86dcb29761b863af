-- uses: folded_database_changes
SELECT CASE WHEN instance_id IS NULL THEN 'fleet'
            WHEN database_name IS NULL THEN 'instance' ELSE 'database' END AS level,
       run_id, instance_id, database_name,
       count(*) FILTER (permission_change = 'GRANT') AS grants,
       count(*) FILTER (permission_change = 'REVOKE') AS revokes,
       grants - revokes AS net_change, count(DISTINCT principal_name) AS principals
FROM folded_database_changes
GROUP BY run_id, ROLLUP (instance_id, database_name)
