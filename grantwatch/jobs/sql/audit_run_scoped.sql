-- uses: server_grants, database_grants, comparisons, audit_history_load
WITH server_rows AS (
    SELECT DISTINCT instance_id, id_snap, lower(rtrim(login_name, ' ')) AS login,
           lower(rtrim(login_type, ' ')) AS kind, is_disabled,
           lower(rtrim(permission_name, ' ')) AS permission, lower(rtrim(permission_type, ' ')) AS class, create_date,
           modify_date
    FROM server_grants
    WHERE starts_with(lower(principal_name), 'hq\')
),
database_rows AS (
    SELECT DISTINCT instance_id, id_snap, lower(rtrim(principal_name, ' ')) AS principal,
           lower(rtrim(login_name, ' ')) AS login,
           lower(rtrim(database_name, ' ')) AS place, lower(rtrim(permission_name, ' ')) AS permission,
           lower(rtrim(permission_type, ' ')) AS class
    FROM database_grants
    WHERE regexp_matches(lower(database_name), '^[a-m]')
      AND (starts_with(lower(principal_name), 'hq\') OR starts_with(lower(directory_name), 'hq\'))
),
stored AS (
    SELECT 'server' AS what, instance_id, id_snap FROM server_rows
    UNION ALL SELECT 'database', instance_id, id_snap FROM database_rows
    UNION ALL SELECT 'event', instance_id, id_snap FROM audit_history_load
    UNION ALL
    SELECT 'server change', instance_id, run_id FROM server_rows JOIN comparisons USING (id_snap)
    ANTI JOIN (SELECT *, id_snap AS other_snap FROM server_rows)
        USING (instance_id, other_snap, login, kind, is_disabled, permission, class, create_date)
    UNION ALL
    SELECT 'database change', instance_id, run_id FROM database_rows JOIN comparisons USING (id_snap)
    ANTI JOIN (SELECT *, id_snap AS other_snap FROM database_rows)
        USING (instance_id, other_snap, principal, login, place, permission, class)
)
SELECT instance_id, id_snap, if(id_snap = 1, 'baseline', 'compared') AS status,
       count(*) FILTER (what = 'server') AS server_grants,
       count(*) FILTER (what = 'database') AS database_grants,
       count(*) FILTER (what = 'event') AS new_events,
       count(*) FILTER (what = 'server change') AS server_changes,
       count(*) FILTER (what = 'database change') AS database_changes,
       new_events + server_changes + database_changes > 0 AS reported
FROM (SELECT DISTINCT instance_id, capture AS id_snap FROM server_principals)
LEFT JOIN stored USING (instance_id, id_snap)
GROUP BY instance_id, id_snap
