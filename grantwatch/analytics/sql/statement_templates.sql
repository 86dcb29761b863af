-- uses: audit_ingest
SELECT lower(trim(regexp_replace(regexp_replace(statement, '\[[^\]]*\]|''[^'']*''|[0-9]+', '?', 'g'),
                                 '[ \t\r\n]+', ' ', 'g'), ' ')) AS template,
       count(*) AS events, count(*) FILTER (NOT succeeded) AS failures,
       count(DISTINCT lower(rtrim(session_server_principal_name, ' '))) AS principals, min(statement) AS example
FROM audit_ingest
WHERE statement IS NOT NULL
GROUP BY ALL
