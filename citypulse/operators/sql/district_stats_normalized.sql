WITH r AS (SELECT *, lower(nfc_normalize(trim(regexp_replace(district, '\s+', ' ', 'g')))) AS k
           FROM telemetry_readings
           WHERE event_timestamp >= TIMESTAMPTZ '2026-03-23 23:30:00+00'),
spellings AS (SELECT k, district, count(*) AS n FROM r GROUP BY k, district),
labels AS (SELECT k, arg_max(district, (n, district)) AS label FROM spellings GROUP BY k)
SELECT l.label AS district, r.device_type, r.metric_name,
       round(CAST(avg(r.metric_value) AS DECIMAL(38, 8)), 2)::DOUBLE AS avg_val,
       round(CAST(min(r.metric_value) AS DECIMAL(38, 8)), 2)::DOUBLE AS min_val,
       round(CAST(max(r.metric_value) AS DECIMAL(38, 8)), 2)::DOUBLE AS max_val,
       count(*) AS sample_count
FROM r LEFT JOIN labels l ON r.k IS NOT DISTINCT FROM l.k
GROUP BY l.label, r.device_type, r.metric_name
ORDER BY district, avg_val DESC
