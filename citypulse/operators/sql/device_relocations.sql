WITH per AS (SELECT device_id, district,
                    timezone('UTC', min(event_timestamp)) AS first_seen,
                    timezone('UTC', max(event_timestamp)) AS last_seen,
                    count(*) AS readings
             FROM telemetry_readings WHERE district IS NOT NULL
             GROUP BY device_id, district),
moved AS (SELECT device_id FROM per GROUP BY device_id HAVING count(*) > 1)
SELECT p.device_id, p.district, p.first_seen, p.last_seen, p.readings
FROM per p JOIN moved m ON p.device_id = m.device_id
ORDER BY p.device_id, p.first_seen, p.district
