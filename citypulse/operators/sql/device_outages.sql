WITH reports AS (
    SELECT device_id, event_timestamp AS reported,
           max(CASE lower(status) WHEN 'active' THEN 0 WHEN 'degraded' THEN 1 ELSE 2 END) AS level
    FROM telemetry_readings
    WHERE lower(status) IN ('active', 'degraded', 'offline')
    GROUP BY ALL
), stretches AS (
    SELECT *, count(*) FILTER (level = 0) OVER (PARTITION BY device_id ORDER BY reported) AS stretch,
           min(reported) FILTER (level = 0) OVER (
               PARTITION BY device_id ORDER BY reported ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended
    FROM reports
)
SELECT device_id, timezone('UTC', min(reported)) AS started_at, timezone('UTC', any_value(ended)) AS ended_at,
       count(*) AS reports, CASE max(level) WHEN 2 THEN 'offline' ELSE 'degraded' END AS worst_status
FROM stretches
WHERE level > 0
GROUP BY device_id, stretch
