-- uses: audit_ingest, impersonations
WITH acts AS (
    SELECT instance_id, event_time, lower(rtrim(session_server_principal_name, ' ')) AS principal,
           lower(rtrim(server_principal_name, ' ')) AS acted_as, EXISTS (
        SELECT 1 FROM impersonations s
        WHERE s.instance_id = e.instance_id AND s.session_id = e.session_id
          AND lower(rtrim(s.target_server_principal_name, ' ')) = lower(rtrim(e.server_principal_name, ' '))
          AND s.event_time BETWEEN e.event_time - INTERVAL 26 HOUR AND e.event_time - INTERVAL 2 HOUR
    ) AS switched
    FROM audit_ingest e
)
SELECT instance_id, principal, acted_as, count(*) AS events, count(*) FILTER (switched) AS with_switch,
       max(event_time) AS last_time
FROM acts
WHERE principal <> '' AND acted_as <> '' AND principal <> acted_as
GROUP BY ALL
