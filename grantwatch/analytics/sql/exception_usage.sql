WITH hidden AS (
    SELECT x.id, e.instance_id, e.event_time
    FROM audit_exceptions x
    JOIN audit_events e
      ON lower(rtrim(x.session_server_principal_name, ' ')) = lower(rtrim(e.session_server_principal_name, ' '))
    WHERE e.session_id > 50 AND e.sequence_number = 1
      AND (x.statement IS NULL OR e.statement IS NULL
           OR lower(trim(x.statement, ' ')) = lower(rtrim(regexp_replace(e.statement, '[\r\n]', '', 'g'), ' ')))
)
SELECT id, count(instance_id) AS hidden_events, count(DISTINCT instance_id) AS instances,
       max(event_time) AS last_event_time,
       session_server_principal_name IS NOT NULL AND statement IS NULL AS hides_all
FROM audit_exceptions LEFT JOIN hidden USING (id)
GROUP BY ALL
