-- uses: folded_database_snapshot
WITH marked AS (
    SELECT *, lag(id_snap) OVER held IS DISTINCT FROM id_snap - 1 AS opens,
           lead(id_snap) OVER held IS DISTINCT FROM id_snap + 1 AS closes
    FROM folded_database_snapshot
    WINDOW held AS (
        PARTITION BY instance_id, principal_name, login_name, database_name, permission_name, permission_type
        ORDER BY id_snap
    )
),
stretches AS (
    SELECT instance_id, principal_name, login_name, database_name, permission_name, permission_type,
           a.id_snap AS first_snap, min(z.id_snap) AS last_snap
    FROM marked a
    JOIN marked z USING (instance_id, principal_name, login_name, database_name, permission_name, permission_type)
    WHERE a.opens AND z.closes AND z.id_snap >= a.id_snap
    GROUP BY ALL
)
SELECT *, TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * first_snap) AS valid_from,
       if(last_snap = (SELECT max(capture) FROM database_principals), NULL,
          TIMESTAMP '2024-03-01 02:00:00' + to_days(7 * last_snap + 7)) AS valid_to
FROM stretches
