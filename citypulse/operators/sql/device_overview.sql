SELECT device_type,
       count(DISTINCT device_id) AS device_count,
       count(*) AS total_events,
       timezone('UTC', max(event_timestamp)) AS last_event
FROM telemetry_readings
WHERE year = '2026' AND month = '03' AND day = '30'
GROUP BY device_type
ORDER BY total_events DESC
