-- Polls run by run: each run sees every capture so far and stores what is later than the mark.
-- uses: accepted_events
WITH RECURSIVE runs AS (
    SELECT capture AS id_snap, row_number() OVER (ORDER BY capture) AS step FROM audit_events GROUP BY capture
),
marks AS (
    SELECT DISTINCT 1::BIGINT AS step, instance_id, TIMESTAMP '1990-01-01 23:59:59' + INTERVAL 2 HOUR AS mark
    FROM audit_events
    UNION ALL
    SELECT m.step + 1, m.instance_id, coalesce(max(e.event_time), m.mark)
    FROM marks m JOIN runs r ON r.step = m.step
    LEFT JOIN accepted_events e ON e.instance_id = m.instance_id AND e.capture <= r.id_snap AND e.event_time > m.mark
    GROUP BY m.step, m.instance_id, m.mark
)
SELECT e.instance_id,
       row_number() OVER (
           PARTITION BY e.instance_id
           ORDER BY event_time, md5(array_to_string([
               coalesce(shown, chr(1)) FOR shown IN [
                   action_name, succeeded::TEXT, is_column_permission::TEXT, session_id::TEXT, class_type_desc,
                   session_server_principal_name, server_principal_name, target_server_principal_name,
                   database_principal_name, server_instance_name, database_name, schema_name, object_name,
                   statement, additional_information
               ]
           ], chr(2)))
       ) AS id,
       r.id_snap, e.* EXCLUDE (instance_id, capture)
FROM marks m JOIN runs r ON r.step = m.step
JOIN accepted_events e ON e.instance_id = m.instance_id AND e.capture <= r.id_snap AND e.event_time > m.mark
