-- uses: audit_history_load
WITH counted AS (
    SELECT instance_id, id_snap, min(session_server_principal_name) AS principal, succeeded, count(*) AS events
    FROM audit_history_load
    GROUP BY instance_id, id_snap, lower(rtrim(session_server_principal_name, ' ')), succeeded
)
SELECT instance_id, id_snap,
       (row_number() OVER (
           PARTITION BY instance_id, id_snap ORDER BY events DESC, principal NULLS FIRST, succeeded
       ))::INT AS "position",
       principal, succeeded, events,
       '<td align=left>' || coalesce(principal, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=center>' || if(succeeded, '1', '0') || '</td><td align=right>' || events || '</td>' AS cells
FROM counted
