-- uses: server_snapshot, audit_ingest
WITH taken AS (
    SELECT DISTINCT instance_id, id_snap, TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * id_snap) AS run_time
    FROM server_snapshot
),
actors AS (
    SELECT e.instance_id, t.id_snap, lower(rtrim(e.session_server_principal_name, ' ')) AS principal, count(*) AS events
    FROM audit_ingest e ASOF JOIN taken t ON t.instance_id = e.instance_id AND e.event_time >= t.run_time
    WHERE e.succeeded AND e.session_server_principal_name IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, count(s.id_snap) > 0 AS listed
FROM actors a LEFT JOIN server_snapshot s
  ON s.instance_id = a.instance_id AND s.id_snap = a.id_snap AND lower(rtrim(s.login_name, ' ')) = a.principal
GROUP BY ALL
HAVING count(*) FILTER (lower(rtrim(s.permission_type, ' ')) = 'server_role') = 0
