WITH pieces AS (
    SELECT instance_id, session_id, event_time, sequence_number, coalesce(min(statement), '') AS piece
    FROM audit_events GROUP BY ALL
)
SELECT instance_id, session_id, event_time, count(*) AS fragments,
       min(sequence_number) = 1 AND max(sequence_number) = count(*) AS complete,
       string_agg(piece, '' ORDER BY sequence_number) AS statement
FROM pieces
GROUP BY instance_id, session_id, event_time
HAVING max(sequence_number) > 1
