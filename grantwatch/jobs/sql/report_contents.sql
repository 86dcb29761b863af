-- The outbox without its markup: each message's table rows in order, in place of its body.
-- uses: server_change_report, database_change_report, audit_detail_report, audit_summary_report
WITH lines AS (
    SELECT instance_id, run_id, 1 AS section, -id AS place, id, cells FROM server_change_report
    UNION ALL SELECT instance_id, run_id, 2, -id, id, cells FROM database_change_report
    UNION ALL SELECT instance_id, id_snap, 3, "position", id, cells FROM audit_detail_report
    UNION ALL SELECT instance_id, id_snap, 4, "position", NULL, cells FROM audit_summary_report
),
servers AS (SELECT instance_id, capture AS run_id, min(server_instance_name) AS name FROM audit_targets GROUP BY ALL)
SELECT instance_id, run_id, 'audit@example.invalid' AS recipients,
       '[' || name || '] SECURITY REPORT OF ' || (DATE '2024-03-01' + 7 * run_id) AS subject,
       array_to_string(
           list_select(['server', 'database', 'detail', 'summary'], list_sort(list(DISTINCT section))), ','
       ) AS sections,
       count(*) AS data_rows,
       list(coalesce('<td align=right>' || id || '</td>', '') || cells ORDER BY section, place) AS table_rows
FROM lines LEFT JOIN servers USING (instance_id, run_id)
GROUP BY instance_id, run_id, name
