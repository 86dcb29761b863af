-- uses: audit_policy_install
WITH watched AS (
    SELECT DISTINCT instance_id, action_group, capture FROM audit_policy_install
    WHERE scope = 'SERVER' AND capture = (SELECT max(capture) FROM audit_targets)
)
SELECT w.instance_id, w.action_group, count(e.capture) AS events,
       count(*) FILTER (e.capture = w.capture) AS latest_capture_events, max(e.event_time) AS last_event_time
FROM watched w
LEFT JOIN audit_events e ON e.instance_id = w.instance_id AND e.action_group = w.action_group AND e.sequence_number = 1
GROUP BY w.instance_id, w.action_group
