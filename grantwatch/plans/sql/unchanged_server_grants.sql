-- uses: server_snapshot
WITH last_two AS (SELECT * FROM server_snapshot WHERE id_snap >= (SELECT max(capture) - 1 FROM server_principals))
SELECT * FROM last_two s
WHERE EXISTS (
    SELECT 1 FROM last_two o
    WHERE o.instance_id = s.instance_id AND o.id_snap <> s.id_snap
      AND o.is_disabled = s.is_disabled AND o.create_date = s.create_date
      AND lower(rtrim(o.login_name, ' ')) = lower(rtrim(s.login_name, ' '))
      AND lower(rtrim(o.login_type, ' ')) = lower(rtrim(s.login_type, ' '))
      AND lower(rtrim(o.permission_name, ' ')) = lower(rtrim(s.permission_name, ' '))
      AND lower(rtrim(o.permission_type, ' ')) = lower(rtrim(s.permission_type, ' '))
)
