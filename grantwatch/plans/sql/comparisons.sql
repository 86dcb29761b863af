-- The two halves of each run's comparison: rows of snapshot id_snap that snapshot other_snap lacks.
WITH runs AS (SELECT DISTINCT capture AS run_id FROM server_principals WHERE capture > 1),
halves AS (
    SELECT run_id, 'GRANT' AS permission_change, run_id AS id_snap, run_id - 1 AS other_snap FROM runs
    UNION ALL
    SELECT run_id, 'REVOKE', run_id - 1, run_id FROM runs
)
SELECT *, TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * run_id) AS discover_change_date,
       TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * id_snap) AS date_snap
FROM halves
