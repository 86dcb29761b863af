WITH RECURSIVE latest AS (
    SELECT * FROM server_principals WHERE capture = (SELECT max(capture) FROM server_principals)
),
logins AS (SELECT instance_id, sid FROM latest WHERE type_desc = 'SQL_LOGIN' AND NOT coalesce(is_disabled, false)),
links AS (SELECT DISTINCT a.instance_id AS reached, b.instance_id AS neighbour FROM logins a JOIN logins b USING (sid)),
connected AS (
    SELECT instance_id, instance_id AS reached FROM latest
    UNION
    SELECT instance_id, neighbour FROM connected JOIN links USING (reached)
)
SELECT instance_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY instance_id
