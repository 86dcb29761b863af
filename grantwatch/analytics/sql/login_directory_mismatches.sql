SELECT instance_id, principal_id, name, type_desc, login_name,
       CASE WHEN sid IS NULL THEN 'no_sid' WHEN login_name IS NULL THEN 'unknown' ELSE 'renamed' END AS finding
FROM server_principals LEFT JOIN login_directory USING (sid)
WHERE capture = (SELECT max(capture) FROM server_principals)
  AND lower(rtrim(name, ' ')) IS DISTINCT FROM lower(rtrim(login_name, ' '))
