-- uses: server_snapshot, comparisons
SELECT s.instance_id, run_id, permission_change, discover_change_date, date_snap, s.* EXCLUDE (instance_id)
FROM server_snapshot s JOIN comparisons c ON c.id_snap = s.id_snap
WHERE NOT EXISTS (
    SELECT 1 FROM server_snapshot o
    WHERE o.instance_id = s.instance_id AND o.id_snap = c.other_snap
      AND o.is_disabled = s.is_disabled AND o.create_date = s.create_date
      AND lower(rtrim(o.login_name, ' ')) = lower(rtrim(s.login_name, ' '))
      AND lower(rtrim(o.login_type, ' ')) = lower(rtrim(s.login_type, ' '))
      AND lower(rtrim(o.permission_name, ' ')) = lower(rtrim(s.permission_name, ' '))
      AND lower(rtrim(o.permission_type, ' ')) = lower(rtrim(s.permission_type, ' '))
)
