-- uses: audit_ingest
SELECT instance_id, lower(rtrim(session_server_principal_name, ' ')) AS principal, count(*) AS attempts,
       count(*) FILTER (succeeded) AS successes, min(event_time) AS first_time, max(event_time) AS last_time
FROM audit_ingest
WHERE lower(rtrim(action_name, ' ')) IN ('grant', 'add member')
  AND principal = lower(rtrim(target_server_principal_name, ' ')) AND principal <> ''
GROUP BY ALL
