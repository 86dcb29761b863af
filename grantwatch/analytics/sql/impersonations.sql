SELECT * FROM audit_events
WHERE succeeded AND action_id IN (SELECT action_id FROM audit_actions WHERE lower(rtrim(name, ' ')) = 'impersonate')
