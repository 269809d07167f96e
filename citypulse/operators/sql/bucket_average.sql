WITH r AS (SELECT timezone('UTC', event_timestamp) AS ts, metric_name, metric_value
           FROM telemetry_readings
           WHERE event_timestamp >= TIMESTAMPTZ '2026-03-30 17:30:00+00')
SELECT date_trunc('hour', ts) + INTERVAL 15 MINUTE * (minute(ts) // 15) AS bucket_15m,
       metric_name,
       round(CAST(avg(metric_value) AS DECIMAL(38, 8)), 3)::DOUBLE AS avg_value,
       count(*) AS samples
FROM r
GROUP BY 1, 2
ORDER BY bucket_15m DESC
