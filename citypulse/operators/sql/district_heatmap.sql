SELECT district, device_type, metric_name,
       round(CAST(avg(metric_value) AS DECIMAL(38, 8)), 2)::DOUBLE AS avg_value,
       round(CAST(min(metric_value) AS DECIMAL(38, 8)), 2)::DOUBLE AS min_value,
       round(CAST(max(metric_value) AS DECIMAL(38, 8)), 2)::DOUBLE AS max_value,
       count(*) AS sample_count
FROM telemetry_readings
WHERE event_timestamp >= TIMESTAMPTZ '2026-03-23 23:30:00+00'
GROUP BY district, device_type, metric_name
ORDER BY district, avg_value DESC
