-- The history, with each statement in lower case and without its comments and string literals.
-- uses: audit_ingest
SELECT *, regexp_replace(
    lower(statement), '(?s)(\[(?:[^\]\r\n]|\]\])*\]|"[^"\r\n]*")|''[^'']*''|--[^\r\n]*|/\*.*?\*/', '\1 ', 'g'
) AS code
FROM audit_ingest
