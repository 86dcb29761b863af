-- uses: folded_database_snapshot
WITH held AS (
    SELECT DISTINCT login_name, instance_id, database_name, permission_name, permission_type
    FROM folded_database_snapshot
    WHERE id_snap = (SELECT max(capture) FROM database_principals) AND login_name <> 'n/a'
),
sized AS (SELECT *, count(*) OVER (PARTITION BY login_name) AS size FROM held QUALIFY size >= 3)
SELECT a.login_name AS login_a, b.login_name AS login_b, count(*) AS shared_grants,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (instance_id, database_name, permission_name, permission_type)
WHERE a.login_name < b.login_name
GROUP BY a.login_name, b.login_name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
