-- Two polls with the exported list, a review of it, and then the other polls with the edited list.
-- uses: audit_history_load
WITH RECURSIVE runs AS (
    SELECT capture AS id_snap, row_number() OVER (ORDER BY capture) AS step FROM audit_events GROUP BY capture
),
early AS (
    SELECT instance_id, id_snap, event_time, lower(rtrim(session_server_principal_name, ' ')) AS login,
           lower(rtrim(regexp_replace(statement, '[\r\n]', '', 'g'), ' ')) AS statement
    FROM audit_history_load JOIN runs USING (id_snap) WHERE step <= 2
),
edited AS (
    SELECT id, session_server_principal_name, statement FROM audit_exceptions WHERE statement IS NOT NULL
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM audit_exceptions) + row_number() OVER (ORDER BY login, statement),
           login, statement
    FROM early WHERE login IS NOT NULL AND statement <> '' AND NOT starts_with(statement, ' ')
    GROUP BY login, statement HAVING count(DISTINCT event_time::DATE) >= 3
),
accepted AS (
    SELECT instance_id, capture, event_time, lower(rtrim(session_server_principal_name, ' ')) AS login
    FROM audit_events e
    JOIN (SELECT DISTINCT action_id, lower(rtrim(name, ' ')) AS action FROM audit_actions) USING (action_id)
    WHERE session_id > 50 AND sequence_number = 1 AND action <> 'impersonate' AND NOT EXISTS (
        SELECT 1 FROM edited x
        WHERE lower(rtrim(x.session_server_principal_name, ' ')) = lower(rtrim(e.session_server_principal_name, ' '))
          AND (e.statement IS NULL
               OR lower(trim(x.statement, ' ')) = lower(rtrim(regexp_replace(e.statement, '[\r\n]', '', 'g'), ' ')))
    )
),
marks AS (
    SELECT 3::BIGINT AS step, instance_id,
           coalesce(max(early.event_time) - INTERVAL 2 HOUR, TIMESTAMP '1990-01-01 23:59:59') AS mark
    FROM (SELECT DISTINCT instance_id FROM audit_events) LEFT JOIN early USING (instance_id) GROUP BY instance_id
    UNION ALL
    SELECT m.step + 1, m.instance_id, coalesce(max(e.event_time), m.mark)
    FROM marks m JOIN runs r ON r.step = m.step
    LEFT JOIN accepted e ON e.instance_id = m.instance_id AND e.capture <= r.id_snap AND e.event_time > m.mark
    GROUP BY m.step, m.instance_id, m.mark
),
stored AS (
    SELECT id_snap, login FROM early
    UNION ALL
    SELECT r.id_snap, login
    FROM marks m JOIN runs r ON r.step = m.step
    JOIN accepted e ON e.instance_id = m.instance_id AND e.capture <= r.id_snap AND e.event_time > m.mark
),
lists AS (
    SELECT false AS reviewed, id, session_server_principal_name, statement FROM audit_exceptions
    UNION ALL SELECT true, * FROM edited
)
SELECT id_snap, id, session_server_principal_name, statement,
       (SELECT count(*) FROM stored s
        WHERE s.id_snap = r.id_snap AND s.login = lower(rtrim(l.session_server_principal_name, ' '))) AS stored_events
FROM runs r JOIN lists l ON reviewed = (step > 2)
