-- uses: audit_history_load
WITH rendered AS (
    SELECT instance_id, id_snap, id, event_time, left(statement, 79) AS preview,
           '<td align=center>' || strftime(event_time, '%Y-%m-%d %H:%M:%S')
           || '</td><td align=left>'
           || coalesce(action_name, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
           || '</td><td align=center>' || if(succeeded, '1', '0')
           || '</td><td align=center>' || if(is_column_permission, '1', '0') || '</td>'
           || array_to_string([
               '<td align=left>'
               || coalesce(shown, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') || '</td>'
               FOR shown IN [class_type_desc, session_server_principal_name, target_server_principal_name,
                             database_name, schema_name, object_name]
           ], '')
           || '<td align=left>'
           || coalesce(preview, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
           || ' /cut</td>' AS cells
    FROM audit_history_load
)
SELECT instance_id, id_snap, (row_number() OVER (run ORDER BY event_time DESC, cells, id DESC))::INT AS "position", id,
       'TOP 10 of ' || count(*) OVER run || ' AUDIT ENTRIES' AS caption, cells
FROM rendered
WINDOW run AS (PARTITION BY instance_id, id_snap)
QUALIFY "position" <= 10
