SELECT year, month, day, count(*) AS record_count, count(DISTINCT device_id) AS unique_devices,
       round(CAST(sum(length(CAST(metric_value AS VARCHAR))) / 1048576.0 AS DECIMAL(38, 8)), 2)::DOUBLE AS est_mb
FROM telemetry_readings
GROUP BY year, month, day
ORDER BY year DESC, month DESC, day DESC
LIMIT 30
