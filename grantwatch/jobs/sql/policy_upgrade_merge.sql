-- uses: versioned_targets, audit_policy_install
WITH ends AS (SELECT min(capture) AS lowest, max(capture) AS highest FROM audit_targets),
entries AS (
    SELECT capture, instance_id, scope, lower(rtrim(database_name, ' ')) AS database_name, action_group
    FROM audit_policy_install
    WHERE instance_id NOT IN (
        SELECT instance_id FROM versioned_targets WHERE version IS NULL AND capture = (SELECT highest FROM ends)
    )
),
stored AS (SELECT * EXCLUDE (capture) FROM entries WHERE capture = (SELECT lowest FROM ends)),
wanted AS (SELECT * EXCLUDE (capture) FROM entries WHERE capture = (SELECT highest FROM ends))
SELECT *, 'ADD' AS change FROM (SELECT * FROM wanted EXCEPT SELECT * FROM stored)
UNION ALL
SELECT *, 'DROP' FROM (SELECT * FROM stored EXCEPT SELECT * FROM wanted)
