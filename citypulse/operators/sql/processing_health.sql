WITH r AS (SELECT date_trunc('hour', timezone('UTC', event_timestamp)) AS hour_bucket, device_type, device_id,
                  CAST(trunc((epoch_us(processed_at) - epoch_us(event_timestamp)) / 1000000.0) AS BIGINT) AS latency
           FROM telemetry_readings
           WHERE year = '2026' AND month = '03' AND day = '30')
SELECT hour_bucket, device_type, count(*) AS record_count, count(DISTINCT device_id) AS unique_devices,
       round(CAST(avg(latency) AS DECIMAL(38, 8)), 1)::DOUBLE AS avg_processing_latency_secs
FROM r GROUP BY hour_bucket, device_type ORDER BY hour_bucket DESC, record_count DESC
