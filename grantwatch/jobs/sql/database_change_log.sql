-- uses: database_snapshot, comparisons
SELECT s.instance_id, run_id, permission_change, discover_change_date, date_snap, s.* EXCLUDE (instance_id)
FROM database_snapshot s JOIN comparisons c ON c.id_snap = s.id_snap
WHERE NOT EXISTS (
    SELECT 1 FROM database_snapshot o
    WHERE o.instance_id = s.instance_id AND o.id_snap = c.other_snap
      AND lower(rtrim(o.principal_name, ' ')) = lower(rtrim(s.principal_name, ' '))
      AND lower(rtrim(o.login_name, ' ')) = lower(rtrim(s.login_name, ' '))
      AND lower(rtrim(o.database_name, ' ')) = lower(rtrim(s.database_name, ' '))
      AND lower(rtrim(o.permission_name, ' ')) = lower(rtrim(s.permission_name, ' '))
      AND lower(rtrim(o.permission_type, ' ')) = lower(rtrim(s.permission_type, ' '))
)
