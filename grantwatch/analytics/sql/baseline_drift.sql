-- uses: server_snapshot
WITH access AS (
    SELECT id_snap, instance_id, lower(rtrim(login_name, ' ')) AS login_name,
           lower(rtrim(login_type, ' ')) AS login_type, is_disabled,
           lower(rtrim(permission_name, ' ')) AS permission_name, lower(rtrim(permission_type, ' ')) AS permission_type
    FROM server_snapshot
),
baseline AS (SELECT * EXCLUDE (id_snap) FROM access WHERE id_snap = (SELECT min(capture) FROM server_principals)),
today AS (SELECT * EXCLUDE (id_snap) FROM access WHERE id_snap = (SELECT max(capture) FROM server_principals))
SELECT *, 'ADDED' AS drift FROM (SELECT * FROM today EXCEPT SELECT * FROM baseline)
UNION ALL
SELECT *, 'REMOVED' FROM (SELECT * FROM baseline EXCEPT SELECT * FROM today)
