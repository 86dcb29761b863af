-- uses: database_snapshot
SELECT instance_id,
       row_number() OVER (
           PARTITION BY instance_id
           ORDER BY id_snap, lower(rtrim(principal_name, ' ')), lower(rtrim(database_name, ' ')),
                    lower(rtrim(permission_name, ' ')), lower(rtrim(login_name, ' ')),
                    lower(rtrim(permission_type, ' '))
       ) AS id,
       TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * id_snap) AS date_snap, * EXCLUDE (instance_id)
FROM database_snapshot
