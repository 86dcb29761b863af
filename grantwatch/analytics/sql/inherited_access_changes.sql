-- uses: server_role_closure, comparisons
SELECT instance_id, run_id, member_principal_id, role_principal_id, permission_change, member_name, role_name, depth
FROM server_role_closure s JOIN comparisons c ON c.id_snap = s.capture
WHERE depth >= 2 AND NOT EXISTS (
    SELECT 1 FROM server_role_closure o
    WHERE o.instance_id = s.instance_id AND o.capture = c.other_snap
      AND o.member_principal_id = s.member_principal_id AND o.role_principal_id = s.role_principal_id
)
