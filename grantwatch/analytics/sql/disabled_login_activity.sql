-- uses: audit_ingest
WITH disabled AS (
    SELECT instance_id, capture, lower(rtrim(name, ' ')) AS principal,
           TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * capture) AS run_time
    FROM server_principals GROUP BY ALL HAVING bool_and(coalesce(is_disabled, false))
)
SELECT e.instance_id, later.capture AS run_id, later.principal, count(*) AS events,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM disabled earlier
JOIN disabled later ON later.instance_id = earlier.instance_id AND later.principal = earlier.principal
 AND later.capture = earlier.capture + 1
JOIN audit_ingest e ON e.instance_id = later.instance_id
 AND lower(rtrim(e.session_server_principal_name, ' ')) = later.principal
WHERE succeeded AND event_time >= earlier.run_time AND event_time < later.run_time
GROUP BY ALL
