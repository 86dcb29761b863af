-- uses: audit_ingest
WITH daily AS (SELECT instance_id, event_time::DATE AS "day", count(*) AS events FROM audit_ingest GROUP BY ALL),
judged AS (SELECT * FROM daily QUALIFY "day" >= min("day") OVER (PARTITION BY instance_id) + 7),
weeks AS (
    SELECT j.instance_id, j."day", j.events, coalesce(d.events, 0) AS earlier
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS back FROM judged) j
    LEFT JOIN daily d ON d.instance_id = j.instance_id AND d."day" = j."day" - j.back
)
SELECT instance_id, "day", events, avg(earlier) AS baseline,
       CASE WHEN min(earlier) < max(earlier) THEN (events - avg(earlier)) / stddev_pop(earlier) END AS z_score,
       7 * events > 2 * sum(earlier) AS is_spike
FROM weeks
GROUP BY instance_id, "day", events
