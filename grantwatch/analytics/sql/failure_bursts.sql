-- uses: audit_ingest
WITH failures AS (
    SELECT DISTINCT instance_id, lower(rtrim(session_server_principal_name, ' ')) AS principal, event_time
    FROM audit_ingest WHERE NOT succeeded AND session_server_principal_name IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY instance_id, principal ORDER BY event_time
        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW
    ) AS recent
    FROM failures
)
SELECT instance_id, principal, max(recent) AS peak_failures,
       first(event_time ORDER BY recent DESC, event_time) AS peak_time,
       count(*) AS total_failures
FROM counted
GROUP BY instance_id, principal
HAVING peak_failures >= 5
