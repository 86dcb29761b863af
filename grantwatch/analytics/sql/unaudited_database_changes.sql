-- uses: database_change_log, audit_ingest
SELECT instance_id, run_id, permission_change, principal_name, login_name, database_name, permission_name,
       permission_type
FROM database_change_log c
WHERE NOT EXISTS (
    SELECT 1 FROM audit_ingest e
    WHERE e.succeeded AND e.instance_id = c.instance_id
      AND lower(rtrim(e.database_name, ' ')) = lower(rtrim(c.database_name, ' '))
      AND e.event_time >= c.discover_change_date - INTERVAL 7 DAY AND e.event_time < c.discover_change_date
      AND contains(lower(e.statement), lower(rtrim(c.principal_name, ' ')))
      AND contains(lower(e.statement), lower(rtrim(c.permission_name, ' ')))
)
