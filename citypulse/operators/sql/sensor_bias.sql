WITH levels AS (
    SELECT device_id, device_type, district, metric_name, date_trunc('hour', event_timestamp) AS hour, median(metric_value) AS level
    FROM telemetry_readings
    WHERE metric_value <> -999 AND isfinite(metric_value) AND device_type IS NOT NULL AND district IS NOT NULL
    GROUP BY ALL
), deviations AS (
    SELECT a.device_id, device_type, district, metric_name, round(any_value(a.level) - median(b.level), 6) AS deviation
    FROM levels a JOIN levels b USING (device_type, district, metric_name, hour)
    WHERE a.device_id <> b.device_id
    GROUP BY a.device_id, device_type, district, metric_name, hour
)
SELECT device_id, device_type, district, metric_name, count(*) AS hours, count(*) FILTER (deviation > 0) AS hours_above, median(deviation) AS bias
FROM deviations
GROUP BY ALL
