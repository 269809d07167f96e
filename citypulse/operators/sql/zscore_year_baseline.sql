WITH stats AS (SELECT device_type, metric_name, avg(metric_value) AS m, stddev_samp(metric_value) AS sd
               FROM telemetry_readings WHERE year = '2026' GROUP BY device_type, metric_name),
hits AS (SELECT r.device_id, r.device_type, r.district, r.metric_name, r.metric_value,
                s.m AS mean_val, s.sd AS stddev_val,
                round(CAST(abs(r.metric_value - s.m) / s.sd AS DECIMAL(38, 8)), 2)::DOUBLE AS z_score,
                timezone('UTC', r.event_timestamp) AS event_timestamp
         FROM telemetry_readings r JOIN stats s ON r.device_type = s.device_type AND r.metric_name = s.metric_name
         WHERE s.sd > 0 AND abs(r.metric_value - s.m) / s.sd > 2)
SELECT * FROM hits
ORDER BY z_score DESC, device_id, device_type, district, metric_name, metric_value, mean_val, stddev_val, event_timestamp
LIMIT 100
