WITH grid AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-23 00:00:00', TIMESTAMP '2026-03-30 00:00:00', INTERVAL 1 HOUR)) AS expected_hour),
counts AS (SELECT date_trunc('hour', timezone('UTC', event_timestamp)) AS hour, count(*) AS n
           FROM telemetry_readings
           WHERE event_timestamp >= TIMESTAMPTZ '2026-03-23 23:30:00+00'
           GROUP BY 1)
SELECT g.expected_hour, coalesce(c.n, 0) AS record_count,
       CASE WHEN c.n IS NULL THEN 'MISSING' ELSE 'OK' END AS status
FROM grid g LEFT JOIN counts c ON g.expected_hour = c.hour
ORDER BY g.expected_hour DESC
