-- uses: server_grants
WITH patterns(pattern, regex) AS (
    VALUES ('lab\%', 'lab\\.*'), ('[a-c]%[_]r_', '[a-c].*_r.'), ('[^h]%svc[_]%', '[^h].*svc_.*')
)
SELECT pattern, instance_id, id_snap, min(g.login_name) AS login_name, min(g.login_type) AS login_type, is_disabled,
       min(g.permission_name) AS permission_name, min(g.permission_type) AS permission_type, create_date, modify_date
FROM server_grants g JOIN patterns ON regexp_full_match(lower(rtrim(principal_name, ' ')), regex, 's')
GROUP BY pattern, instance_id, id_snap, lower(rtrim(g.login_name, ' ')), lower(rtrim(g.login_type, ' ')), is_disabled,
         lower(rtrim(g.permission_name, ' ')), lower(rtrim(g.permission_type, ' ')), create_date, modify_date
