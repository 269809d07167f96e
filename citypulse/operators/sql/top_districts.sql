SELECT district, round(CAST(avg(metric_value) AS DECIMAL(38, 8)), 2)::DOUBLE AS avg_metric
FROM telemetry_readings
WHERE year = '2026' AND metric_name = 'temperature'
GROUP BY district
ORDER BY avg_metric DESC, district ASC NULLS LAST
LIMIT 5
