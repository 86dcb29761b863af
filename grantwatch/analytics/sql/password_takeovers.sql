-- uses: password_changes, audit_ingest
SELECT c.*, min(event_time) AS used_at, (epoch_us(min(event_time)) - epoch_us(changed_at)) // 1000000 AS delay_seconds
FROM password_changes c
JOIN audit_ingest e ON e.instance_id = c.instance_id AND lower(rtrim(e.session_server_principal_name, ' ')) = c.login
WHERE changed_by NOT IN (login, '') AND succeeded
  AND event_time > changed_at AND event_time <= changed_at + INTERVAL 1 HOUR
GROUP BY c.instance_id, login, changed_by, changed_at
