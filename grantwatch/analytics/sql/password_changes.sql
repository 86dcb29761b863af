-- Each successful change of a login's password.
-- uses: statement_code
WITH stated AS (
    SELECT *, regexp_extract(
        code, '\balter\s+login\s+(?:\[((?:[^\]\r\n]|\]\])*)\]|([\pL\pN_@#$]+))\s*with\s[^;]*?\bpassword\s*=',
        ['quoted', 'bare']
    ) AS part
    FROM statement_code WHERE succeeded
)
SELECT instance_id,
       coalesce(nullif(lower(rtrim(target_server_principal_name, ' ')), ''),
                rtrim(replace(part.quoted || part.bare, ']]', ']'), ' ')) AS login,
       lower(rtrim(session_server_principal_name, ' ')) AS changed_by, event_time AS changed_at
FROM stated
WHERE login <> '' AND (
    part.quoted || part.bare <> ''
    OR (lower(rtrim(action_name, ' ')) IN ('change password', 'reset password')
        AND lower(rtrim(class_type_desc, ' ')) = 'login')
)
