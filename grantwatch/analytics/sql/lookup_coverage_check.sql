WITH codes AS (
    SELECT 'action' AS lookup, action_id AS code,
           (SELECT count(DISTINCT lower(rtrim(a.name, ' ')))
            FROM audit_actions a WHERE a.action_id = e.action_id) AS "names",
           count(*) AS events, count(DISTINCT instance_id) AS instances
    FROM audit_events e GROUP BY action_id
    UNION ALL
    SELECT 'class', class_type,
           (SELECT count(DISTINCT lower(rtrim(c.class_type_desc, ' ')))
            FROM audit_class_map c WHERE c.class_type = e.class_type),
           count(*), count(DISTINCT instance_id)
    FROM audit_events e GROUP BY class_type
)
SELECT lookup, code, "names",
       CASE WHEN "names" = 0 THEN 'unknown' WHEN "names" = 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       events, instances
FROM codes
