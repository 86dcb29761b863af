WITH RECURSIVE steps AS (
    SELECT DISTINCT instance_id, lower(rtrim(permission_name, ' ')) AS permission_name,
           lower(rtrim(class_desc, ' ')) AS class_desc,
           grantor_principal_id, grantee_principal_id
    FROM server_permissions
    WHERE capture = (SELECT max(capture) FROM server_permissions) AND grantor_principal_id <> grantee_principal_id
),
chains AS (
    SELECT *, 1 AS hops, count(*) OVER (PARTITION BY instance_id, permission_name, class_desc) AS longest_possible
    FROM steps
    UNION
    SELECT c.instance_id, c.permission_name, c.class_desc, c.grantor_principal_id, s.grantee_principal_id, c.hops + 1,
           c.longest_possible
    FROM chains c JOIN steps s ON s.instance_id = c.instance_id AND s.permission_name = c.permission_name
     AND s.class_desc = c.class_desc AND s.grantor_principal_id = c.grantee_principal_id
    WHERE c.hops < c.longest_possible
),
shortest AS (
    SELECT * EXCLUDE (hops, longest_possible), min(hops) AS distance FROM chains
    WHERE grantor_principal_id <> grantee_principal_id
    GROUP BY ALL
)
SELECT instance_id, permission_name, class_desc, grantor_principal_id,
       count(*) FILTER (distance = 1) AS direct_grantees,
       count(*) AS all_grantees, max(distance) AS max_depth
FROM shortest
GROUP BY ALL
