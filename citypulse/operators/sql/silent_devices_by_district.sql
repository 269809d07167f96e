SELECT district, device_id, timezone('UTC', max(event_timestamp)) AS last_seen, count(*) AS readings
FROM telemetry_readings
WHERE event_timestamp >= TIMESTAMPTZ '2026-03-22 23:30:00+00'
GROUP BY district, device_id
HAVING max(event_timestamp) < TIMESTAMPTZ '2026-03-29 23:30:00+00'
ORDER BY district NULLS LAST, last_seen, device_id
