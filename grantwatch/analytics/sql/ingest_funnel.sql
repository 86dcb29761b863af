-- uses: judged_events, audit_history_load
WITH outcomes AS (
    SELECT instance_id, capture, CASE
        WHEN session_id <= 50 THEN 'system_session'
        WHEN sequence_number <> 1 THEN 'fragment'
        WHEN NOT EXISTS (SELECT 1 FROM audit_actions a WHERE a.action_id = e.action_id) THEN 'unknown_action'
        WHEN action_id NOT IN (SELECT action_id FROM audit_actions WHERE lower(rtrim(name, ' ')) <> 'impersonate')
            THEN 'impersonation'
        WHEN excepted THEN 'exception'
        WHEN EXISTS (
            SELECT 1 FROM audit_history_load h
            WHERE h.instance_id = e.instance_id AND h.id_snap = e.capture
              AND h.event_time = e.event_time + INTERVAL 2 HOUR
        ) THEN 'stored'
        ELSE 'late' END AS outcome
    FROM judged_events e
)
SELECT *, count(*) AS events FROM outcomes GROUP BY ALL
