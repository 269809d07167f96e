WITH hourly AS (
  SELECT hour(timezone('UTC', event_timestamp))::BIGINT AS hr,
         round(CAST(avg(metric_value) FILTER (day = '30') AS DECIMAL(38, 8)), 2)::DOUBLE AS avg_today,
         round(CAST(avg(metric_value) FILTER (day = '29') AS DECIMAL(38, 8)), 2)::DOUBLE AS avg_yesterday
  FROM telemetry_readings
  WHERE metric_name = 'co2_ppm' AND year = '2026' AND month = '03' AND day IN ('29', '30')
  GROUP BY ALL)
SELECT *, round(CAST(avg_today - avg_yesterday AS DECIMAL(38, 8)), 2)::DOUBLE AS delta
FROM hourly WHERE avg_today IS NOT NULL ORDER BY hr
