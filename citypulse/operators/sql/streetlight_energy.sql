WITH reports AS (
    SELECT DISTINCT ON (device_id, event_timestamp) device_id, event_timestamp AS start, metric_value AS watts, district
    FROM telemetry_readings
    WHERE metric_name = 'power_watts' AND metric_value >= 0 AND isfinite(metric_value)
    ORDER BY device_id, event_timestamp, metric_value DESC, district NULLS LAST
), stretches AS (
    SELECT *, lead(start) OVER (PARTITION BY device_id ORDER BY start) AS stop FROM reports
), pieces AS (
    SELECT device_id, district, watts, day::DATE AS date,
           epoch_us(least(stop, day + INTERVAL 1 DAY)) - epoch_us(greatest(start, day)) AS micros
    FROM (
        SELECT *, unnest(generate_series(date_trunc('day', start), stop - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
        FROM stretches WHERE stop - start <= INTERVAL 24 HOURS
    )
)
SELECT district, date, count(DISTINCT device_id) AS lights, sum(micros) / 3.6e9 AS metered_hours, sum(watts * micros) / 3.6e12 AS kwh
FROM pieces
GROUP BY district, date
