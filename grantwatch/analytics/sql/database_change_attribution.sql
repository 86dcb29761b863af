-- uses: database_change_log, audit_ingest
WITH changes AS MATERIALIZED (SELECT *, row_number() OVER () AS change_id FROM database_change_log),
evidence AS (
    SELECT change_id, e.event_time, lower(rtrim(e.session_server_principal_name, ' ')) AS actor,
           count(*) OVER (PARTITION BY change_id) AS found
    FROM changes c JOIN audit_ingest e ON e.instance_id = c.instance_id
     AND lower(rtrim(e.database_name, ' ')) = lower(rtrim(c.database_name, ' '))
    WHERE e.succeeded
      AND e.event_time >= c.discover_change_date - INTERVAL 7 DAY AND e.event_time < c.discover_change_date
      AND contains(lower(e.statement), lower(rtrim(c.principal_name, ' ')))
      AND contains(lower(e.statement), lower(rtrim(c.permission_name, ' ')))
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY e.event_time DESC, actor NULLS LAST) = 1
)
SELECT instance_id, run_id, permission_change, principal_name, login_name, database_name, permission_name,
       permission_type, coalesce(found, 0) AS evidence, event_time, actor
FROM changes LEFT JOIN evidence USING (change_id)
