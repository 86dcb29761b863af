-- uses: policy_groups, versioned_targets, policy_event_filter
WITH unwatched AS (FROM audit_events EXCEPT ALL FROM policy_event_filter),
explained AS (
    SELECT e.*, CASE WHEN g.action_group IS NULL THEN 'not_in_policy' WHEN EXISTS (
        SELECT 1 FROM versioned_targets t
        WHERE t.instance_id = e.instance_id AND t.capture = e.capture AND t.version < g.min_version
          AND (t.scope = 'SERVER'
               OR t.scope = 'DATABASE' AND lower(rtrim(t.database_name, ' ')) = lower(rtrim(e.database_name, ' ')))
    ) THEN 'version_too_old' ELSE 'no_readable_target' END AS reason
    FROM unwatched e LEFT JOIN policy_groups g ON g.action_group = e.action_group
)
SELECT instance_id, action_group, reason, count(*) AS events, max(capture) AS last_capture FROM explained GROUP BY ALL
