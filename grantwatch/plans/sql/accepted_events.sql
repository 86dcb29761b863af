-- The decoded records that are neither noise nor excepted, in local time, whatever their time.
-- uses: judged_events
WITH actions AS (
    SELECT action_id, min(name) AS action_name FROM audit_actions
    WHERE lower(rtrim(name, ' ')) <> 'impersonate'
    GROUP BY action_id, lower(rtrim(name, ' '))
)
SELECT instance_id, capture, event_time + INTERVAL 2 HOUR AS event_time, action_name, succeeded, is_column_permission,
       session_id, class_type_desc, session_server_principal_name, server_principal_name,
       target_server_principal_name, database_principal_name, server_instance_name, database_name, schema_name,
       object_name, statement, additional_information
FROM judged_events JOIN actions USING (action_id) LEFT JOIN audit_class_map USING (class_type)
WHERE session_id > 50 AND sequence_number = 1 AND NOT excepted
