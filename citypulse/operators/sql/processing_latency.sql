WITH r AS (SELECT date_trunc('hour', timezone('UTC', event_timestamp)) AS hour_bucket, device_id,
                  CAST(trunc((epoch_us(processed_at) - epoch_us(event_timestamp)) / 1000000.0) AS BIGINT) AS latency
           FROM telemetry_readings
           WHERE event_timestamp >= TIMESTAMPTZ '2026-03-28 23:30:00+00')
SELECT hour_bucket, count(*) AS record_count, count(DISTINCT device_id) AS unique_devices,
       round(CAST(avg(latency) AS DECIMAL(38, 8)), 1)::DOUBLE AS avg_latency_secs,
       max(latency) AS max_latency_secs
FROM r GROUP BY hour_bucket ORDER BY hour_bucket DESC
