WITH w AS (SELECT device_id, metric_name, metric_value, timezone('UTC', event_timestamp) AS event_timestamp
           FROM telemetry_readings WHERE event_timestamp >= TIMESTAMPTZ '2026-03-30 21:30:00+00'),
r AS (SELECT *, avg(metric_value) OVER (PARTITION BY device_id, metric_name
                                        ORDER BY event_timestamp, metric_value
                                        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_avg
      FROM w)
SELECT device_id, metric_name, metric_value, event_timestamp, rolling_avg,
       round(CAST(metric_value / rolling_avg AS DECIMAL(38, 8)), 2)::DOUBLE AS spike_ratio
FROM r WHERE rolling_avg > 0 AND metric_value > 3 * rolling_avg
ORDER BY spike_ratio DESC
