WITH judged AS (
    SELECT instance_id, capture, concat_ws(',',
        if(length(additional_information) > 4000, 'additional_information', NULL),
        if(length(database_name) > 128, 'database_name', NULL),
        if(length(database_principal_name) > 128, 'database_principal_name', NULL),
        if(length(object_name) > 128, 'object_name', NULL),
        if(length(schema_name) > 128, 'schema_name', NULL),
        if(length(server_instance_name) > 128, 'server_instance_name', NULL),
        if(length(server_principal_name) > 128, 'server_principal_name', NULL),
        if(session_id < -32768 OR session_id > 32767, 'session_id', NULL),
        if(length(session_server_principal_name) > 128, 'session_server_principal_name', NULL),
        if(length(statement) > 4000, 'statement', NULL),
        if(length(target_server_principal_name) > 128, 'target_server_principal_name', NULL)) AS broken
    FROM audit_events
)
SELECT instance_id, capture, if(broken = '', 'ok', broken) AS verdict, count(*) AS events FROM judged GROUP BY ALL
