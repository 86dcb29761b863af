-- uses: audit_ingest, audit_history_load
SELECT * FROM audit_ingest
EXCEPT
SELECT * EXCLUDE (id, id_snap) FROM audit_history_load
