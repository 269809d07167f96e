WITH j AS (SELECT ts, body FROM job_events WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (SELECT timezone('UTC', ts) AS ts,
             json_extract_string(body, '$.source') AS source, json_type(body, '$.source') AS source_type,
             json_extract_string(body, '$."detail-type"') AS detail_type, json_type(body, '$."detail-type"') AS detail_type_type,
             json_extract_string(body, '$.detail.jobName') AS job_name, json_type(body, '$.detail.jobName') AS job_name_type,
             json_extract_string(body, '$.detail.state') AS state, json_type(body, '$.detail.state') AS state_type,
             coalesce(json_extract_string(body, '$.detail.startedOn'), '') AS started
      FROM j)
SELECT ts, job_name, state,
       'ALERT: Glue job ' || job_name || ' entered state ' || state || ' (started: ' || started || ')' AS message
FROM f
WHERE source_type = 'VARCHAR' AND source = 'aws.glue'
  AND detail_type_type = 'VARCHAR' AND detail_type = 'Glue Job State Change'
  AND job_name_type = 'VARCHAR' AND job_name = 'city-telemetry-refine-prod'
  AND state_type = 'VARCHAR' AND state IN ('FAILED', 'TIMEOUT', 'STOPPED')
