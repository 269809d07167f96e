SELECT device_id, metric_name, avg(metric_value) AS avg_val
FROM telemetry_readings
WHERE year = '2026' AND month = '03' AND day = '15'
GROUP BY device_id, metric_name
