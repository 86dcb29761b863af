-- Each event group of the policy, with the targets and versions that it applies to.
SELECT false AS servers_only, 0 AS min_version, unnest([
    'APPLICATION_ROLE_CHANGE_PASSWORD_GROUP', 'AUDIT_CHANGE_GROUP', 'DATABASE_OBJECT_OWNERSHIP_CHANGE_GROUP',
    'DATABASE_OBJECT_PERMISSION_CHANGE_GROUP', 'DATABASE_OWNERSHIP_CHANGE_GROUP', 'DATABASE_PERMISSION_CHANGE_GROUP',
    'DATABASE_PRINCIPAL_CHANGE_GROUP', 'DATABASE_PRINCIPAL_IMPERSONATION_GROUP', 'DATABASE_ROLE_MEMBER_CHANGE_GROUP',
    'SCHEMA_OBJECT_OWNERSHIP_CHANGE_GROUP', 'SCHEMA_OBJECT_PERMISSION_CHANGE_GROUP']) AS action_group
UNION ALL
SELECT true, 0, unnest([
    'LOGIN_CHANGE_PASSWORD_GROUP', 'SERVER_OBJECT_OWNERSHIP_CHANGE_GROUP', 'SERVER_OBJECT_PERMISSION_CHANGE_GROUP',
    'SERVER_PERMISSION_CHANGE_GROUP', 'SERVER_PRINCIPAL_CHANGE_GROUP', 'SERVER_PRINCIPAL_IMPERSONATION_GROUP',
    'SERVER_ROLE_MEMBER_CHANGE_GROUP'])
UNION ALL
SELECT false, 11, unnest(['USER_CHANGE_PASSWORD_GROUP', 'USER_DEFINED_AUDIT_GROUP'])
