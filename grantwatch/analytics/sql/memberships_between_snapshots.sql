-- uses: audit_ingest
WITH moves AS (
    SELECT instance_id, lower(rtrim(database_name, ' ')) AS database_name, lower(rtrim(object_name, ' ')) AS role_name,
           lower(rtrim(target_server_principal_name, ' ')) AS member, lower(rtrim(action_name, ' ')) AS kind, event_time
    FROM audit_ingest WHERE succeeded
),
held AS (
    SELECT instance_id, database_name, role_name, member, a.event_time AS added_at, min(d.event_time) AS dropped_at
    FROM moves a JOIN moves d USING (instance_id, database_name, role_name, member)
    WHERE a.kind = 'add member' AND d.kind = 'drop member' AND d.event_time > a.event_time
    GROUP BY ALL
)
SELECT *, (epoch_us(dropped_at) - epoch_us(added_at)) // 1000000 AS held_seconds
FROM held
WHERE time_bucket(INTERVAL 7 DAY, dropped_at, TIMESTAMP '2024-03-01 02:00:00') <= added_at
