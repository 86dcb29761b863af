-- uses: server_grants
SELECT instance_id, id_snap, min(g.login_name) AS login_name, min(g.login_type) AS login_type, is_disabled,
       min(g.permission_name) AS permission_name, min(g.permission_type) AS permission_type, create_date, modify_date
FROM server_grants g
GROUP BY instance_id, id_snap, lower(rtrim(g.login_name, ' ')), lower(rtrim(g.login_type, ' ')), is_disabled,
         lower(rtrim(g.permission_name, ' ')), lower(rtrim(g.permission_type, ' ')), create_date, modify_date
