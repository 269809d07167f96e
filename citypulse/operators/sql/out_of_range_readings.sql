WITH ranges(device_type, metric_name, low, high) AS (
    VALUES ('air_quality_sensor', 'co2_ppm', 350, 800), ('air_quality_sensor', 'pm25', 0, 150),
           ('air_quality_sensor', 'pm10', 0, 200), ('air_quality_sensor', 'humidity', 20, 95),
           ('air_quality_sensor', 'temperature', 10, 40), ('traffic_counter', 'vehicle_count', 0, 300),
           ('traffic_counter', 'avg_speed_kmh', 0, 120), ('traffic_counter', 'occupancy_pct', 0, 100),
           ('smart_streetlight', 'power_watts', 50, 250), ('smart_streetlight', 'lux', 0, 1000),
           ('smart_streetlight', 'temperature', 15, 70), ('water_meter', 'flow_lpm', 0, 500),
           ('water_meter', 'pressure_bar', 1, 8), ('water_meter', 'temperature', 5, 30),
           ('noise_sensor', 'decibels', 30, 100), ('noise_sensor', 'peak_db', 40, 120)
), judged AS (
    SELECT t.*, coalesce(own.low, wide.low) AS low, coalesce(own.high, wide.high) AS high
    FROM telemetry_readings t
    JOIN (SELECT metric_name, min(low) AS low, max(high) AS high FROM ranges GROUP BY metric_name) wide USING (metric_name)
    LEFT JOIN ranges own ON own.metric_name = t.metric_name AND own.device_type = t.device_type
)
SELECT device_id, year, month, day, metric_name, count(*) AS readings,
       count(*) FILTER (metric_value < low) AS below, count(*) FILTER (metric_value > high) AS above,
       count(*) FILTER (metric_value = -999) AS sentinels
FROM judged
GROUP BY ALL
HAVING below + above > 0
