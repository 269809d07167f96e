SELECT device_id, device_type, district, timezone('UTC', max(event_timestamp)) AS last_seen
FROM telemetry_readings
GROUP BY device_id, device_type, district
HAVING max(event_timestamp) < TIMESTAMPTZ '2026-03-30 23:00:00+00'
ORDER BY last_seen
