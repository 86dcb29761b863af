-- uses: accepted_events
SELECT * EXCLUDE (capture) FROM accepted_events WHERE event_time - INTERVAL 2 HOUR > TIMESTAMP '1990-01-01 23:59:59'
