-- uses: versioned_targets, policy_groups
SELECT instance_id, capture, scope, database_name, version, action_group
FROM versioned_targets
JOIN policy_groups ON version >= min_version AND (scope = 'SERVER' OR (scope = 'DATABASE' AND NOT servers_only))
