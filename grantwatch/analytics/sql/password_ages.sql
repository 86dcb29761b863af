-- uses: password_changes
WITH logins AS (
    SELECT *, TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * capture) AS run_time FROM server_principals
    WHERE capture = (SELECT max(capture) FROM server_principals)
      AND type_desc = 'SQL_LOGIN' AND NOT coalesce(is_disabled, false)
)
SELECT l.instance_id, principal_id, name, coalesce(max(changed_at), create_date) AS set_at,
       count(changed_at) > 0 AS change_logged, (run_time::DATE - set_at::DATE)::INT AS age_days
FROM logins l
LEFT JOIN password_changes c ON c.instance_id = l.instance_id AND c.login = lower(rtrim(l.name, ' '))
 AND c.changed_at > l.create_date AND c.changed_at < l.run_time
GROUP BY l.instance_id, principal_id, name, create_date, run_time
