-- uses: statement_code
WITH matched AS (
    SELECT *, regexp_extract(
        code,
        '\balter\s+authorization\s+on\s+(?:([a-z ]+?)\s*::\s*)?(?:(\[[^\]]*\]|[\pL\pN_@#$]+)\s*\.\s*)?'
        || '(\[[^\]]*\]|[\pL\pN_@#$]+)\s*to\b\s*(\[(?:[^\]]|\]\])*\]|[\pL\pN_@#$]+)',
        ['kind', 'qualifier', 'target', 'recipient']
    ) AS part
    FROM statement_code WHERE succeeded AND lower(rtrim(action_name, ' ')) = 'take ownership'
),
stated AS (
    SELECT *, [nullif(rtrim(replace(regexp_replace(name, '^\[(.*)\]$', '\1'), ']]', ']'), ' '), '')
               FOR name IN [part.kind, part.qualifier, part.target, part.recipient]] AS said
    FROM matched
),
named AS (
    SELECT instance_id, said, nullif(lower(rtrim(class_type_desc, ' ')), '') AS class,
           nullif(lower(rtrim(database_name, ' ')), '') AS in_database,
           coalesce(nullif(lower(rtrim(schema_name, ' ')), ''), said[2]) AS in_schema,
           coalesce(nullif(lower(rtrim(object_name, ' ')), ''), said[3]) AS object_name,
           coalesce(nullif(lower(rtrim(target_server_principal_name, ' ')), ''), said[4]) AS "owner",
           event_time AS owned_since, lower(rtrim(session_server_principal_name, ' ')) AS given_by
    FROM stated
),
transfers AS (
    SELECT *, CASE WHEN said[3] IS NOT NULL THEN coalesce(said[1], 'object')
                   WHEN class = 'schema' OR (class IS NULL AND in_schema = object_name) THEN 'schema'
                   WHEN in_schema IS NOT NULL THEN 'object'
                   WHEN class IS NULL AND in_database = object_name THEN 'database'
                   ELSE class END AS kind,
           if(kind IN ('endpoint', 'server role'), NULL, in_database) AS database_name,
           if(kind = 'schema', object_name, in_schema) AS schema_name
    FROM named WHERE object_name IS NOT NULL
)
SELECT instance_id, coalesce(max(class) OVER securable, kind) AS class_type_desc, database_name, schema_name,
       object_name, t.owner,
       if(t.owner IS NULL, 'unknown', (
           SELECT CASE WHEN count(*) = 0 THEN 'missing'
                       WHEN count(*) FILTER (is_disabled) = count(*) THEN 'disabled' ELSE 'enabled' END
           FROM server_principals p
           WHERE p.capture = (SELECT max(capture) FROM server_principals)
             AND p.instance_id = t.instance_id AND lower(rtrim(p.name, ' ')) = t.owner
       )) AS owner_status,
       owned_since, given_by
FROM transfers t
WINDOW securable AS (PARTITION BY instance_id, kind, database_name, schema_name, object_name)
QUALIFY row_number() OVER (securable ORDER BY owned_since DESC, t.owner DESC NULLS LAST, given_by DESC NULLS LAST) = 1
