-- uses: audit_ingest
WITH facts AS (
    SELECT event_time::DATE AS "day", lower(rtrim(action_name, ' ')) AS action_name,
           lower(rtrim(class_type_desc, ' ')) AS class_type_desc,
           lower(rtrim(session_server_principal_name, ' ')) AS principal, succeeded
    FROM audit_ingest
)
SELECT grouping("day", action_name, class_type_desc)::INT AS level, "day", action_name, class_type_desc,
       count(*) AS events, count(*) FILTER (NOT succeeded) AS failures, count(DISTINCT principal) AS principals
FROM facts
GROUP BY CUBE ("day", action_name, class_type_desc)
HAVING count(*) > 0
