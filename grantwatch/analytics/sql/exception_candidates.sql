-- uses: audit_ingest
WITH spelled AS (
    SELECT lower(rtrim(session_server_principal_name, ' ')) AS principal,
           lower(rtrim(regexp_replace(statement, '[\r\n]', '', 'g'), ' ')) AS statement, event_time, instance_id
    FROM audit_ingest
)
SELECT principal, statement, count(DISTINCT event_time::DATE) AS days, count(*) AS events,
       count(DISTINCT instance_id) AS instances
FROM spelled
WHERE principal IS NOT NULL AND statement <> '' AND NOT starts_with(statement, ' ')
GROUP BY principal, statement
HAVING days >= 3
