WITH w AS (SELECT * FROM telemetry_readings WHERE event_timestamp >= TIMESTAMPTZ '2026-03-29 23:30:00+00'),
stats AS (SELECT device_type, metric_name, avg(metric_value) AS m, stddev_samp(metric_value) AS sd
          FROM w GROUP BY device_type, metric_name),
hits AS (SELECT w.device_id, w.device_type, w.district, w.metric_name,
                round(CAST(w.metric_value AS DECIMAL(38, 8)), 3)::DOUBLE AS raw_value,
                round(CAST(s.m AS DECIMAL(38, 8)), 3)::DOUBLE AS mean_val,
                round(CAST(s.sd AS DECIMAL(38, 8)), 3)::DOUBLE AS stddev_val,
                round(CAST(abs(w.metric_value - s.m) / s.sd AS DECIMAL(38, 8)), 2)::DOUBLE AS z_score,
                timezone('UTC', w.event_timestamp) AS event_timestamp
         FROM w JOIN stats s ON w.device_type = s.device_type AND w.metric_name = s.metric_name
         WHERE s.sd > 0 AND abs(w.metric_value - s.m) / s.sd > 2)
SELECT * FROM hits
ORDER BY z_score DESC, device_id, device_type, district, metric_name, raw_value, mean_val, stddev_val, event_timestamp
LIMIT 100
