-- uses: server_snapshot
SELECT instance_id,
       row_number() OVER (
           PARTITION BY instance_id
           ORDER BY id_snap, lower(rtrim(login_name, ' ')) NULLS FIRST, lower(rtrim(permission_name, ' ')),
                    lower(rtrim(login_type, ' ')), is_disabled NULLS FIRST, lower(rtrim(permission_type, ' ')),
                    create_date, modify_date
       ) AS id,
       TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * id_snap) AS date_snap, * EXCLUDE (instance_id)
FROM server_snapshot
