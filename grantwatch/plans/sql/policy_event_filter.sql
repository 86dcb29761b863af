-- uses: audit_policy_install
SELECT * FROM audit_events e
WHERE EXISTS (
    SELECT 1 FROM audit_policy_install p
    WHERE p.instance_id = e.instance_id AND p.capture = e.capture AND p.action_group = e.action_group
      AND (p.scope = 'SERVER' OR lower(rtrim(p.database_name, ' ')) = lower(rtrim(e.database_name, ' ')))
)
