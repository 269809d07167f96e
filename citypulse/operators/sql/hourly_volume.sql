SELECT date_trunc('hour', timezone('UTC', event_timestamp)) AS hour_bucket,
       device_type,
       count(*) AS event_count
FROM telemetry_readings
WHERE event_timestamp >= TIMESTAMPTZ '2026-03-29 23:30:00+00'
GROUP BY 1, 2
ORDER BY hour_bucket, event_count DESC
