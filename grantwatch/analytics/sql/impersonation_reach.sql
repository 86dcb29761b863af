-- uses: impersonations
WITH RECURSIVE steps AS (
    SELECT DISTINCT instance_id, lower(rtrim(server_principal_name, ' ')) AS login,
           lower(rtrim(target_server_principal_name, ' ')) AS reaches
    FROM impersonations
    WHERE login <> '' AND reaches <> ''
),
chains AS (
    SELECT *, 1 AS hops, count(DISTINCT reaches) OVER (PARTITION BY instance_id) AS longest_possible FROM steps
    UNION
    SELECT c.instance_id, c.login, s.reaches, c.hops + 1, c.longest_possible
    FROM chains c JOIN steps s ON s.instance_id = c.instance_id AND s.login = c.reaches
    WHERE c.hops < c.longest_possible
)
SELECT instance_id, login, reaches, min(hops) AS hops FROM chains WHERE login <> reaches GROUP BY ALL
