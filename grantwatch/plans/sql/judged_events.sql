-- Every audit record, with whether the exception list hides it.
SELECT e.*, EXISTS (
    SELECT 1 FROM audit_exceptions x
    WHERE lower(rtrim(x.session_server_principal_name, ' ')) = lower(rtrim(e.session_server_principal_name, ' '))
      AND (x.statement IS NULL OR e.statement IS NULL
           OR lower(trim(x.statement, ' ')) = lower(rtrim(regexp_replace(e.statement, '[\r\n]', '', 'g'), ' ')))
) AS excepted
FROM audit_events e
