-- uses: database_change_log
SELECT instance_id, run_id, permission_change, lower(rtrim(principal_name, ' ')) AS principal_name,
       lower(rtrim(login_name, ' ')) AS login_name, lower(rtrim(database_name, ' ')) AS database_name,
       lower(rtrim(permission_name, ' ')) AS permission_name, lower(rtrim(permission_type, ' ')) AS permission_type
FROM database_change_log
