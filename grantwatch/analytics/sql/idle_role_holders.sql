WITH holders AS (
    SELECT instance_id, principal_id, name, capture,
           (SELECT count(*) FROM server_role_members m
            WHERE m.instance_id = p.instance_id AND m.capture = p.capture
              AND m.member_principal_id = p.principal_id) AS roles,
           (SELECT max(event_time) FROM audit_events e
            WHERE e.instance_id = p.instance_id
              AND lower(rtrim(e.session_server_principal_name, ' ')) = lower(rtrim(p.name, ' '))) AS last_event_time
    FROM server_principals p
    WHERE capture = (SELECT max(capture) FROM server_principals)
      AND type_desc <> 'SERVER_ROLE' AND NOT coalesce(is_disabled, false)
)
SELECT * EXCLUDE (capture) FROM holders
WHERE roles > 0 AND (last_event_time IS NULL OR last_event_time < TIMESTAMP '2024-03-01' + to_days(7 * capture - 14))
