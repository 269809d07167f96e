WITH charts(chart, source, metric, statistic, period) AS (VALUES
    ('api_requests', 'api', 'requests', 'Sum', 300),
    ('api_latency', 'api', 'latency_ms', 'p99', 300),
    ('api_errors', 'api', 'errors_4xx', 'Sum', 300),
    ('api_errors', 'api', 'errors_5xx', 'Sum', 300),
    ('function_invocations', 'ingest', 'invocations', 'Sum', 300),
    ('function_invocations', 'processor', 'invocations', 'Sum', 300),
    ('function_errors', 'ingest', 'errors', 'Sum', 300),
    ('function_errors', 'processor', 'errors', 'Sum', 300),
    ('function_duration', 'ingest', 'duration_ms', 'p99', 300),
    ('function_duration', 'processor', 'duration_ms', 'p99', 300),
    ('stream_incoming', 'stream', 'incoming_records', 'Sum', 60),
    ('stream_iterator_age', 'stream', 'iterator_age_ms', 'p99', 60),
    ('stream_throttles', 'stream', 'read_throttles', 'Sum', 60),
    ('stream_throttles', 'stream', 'write_throttles', 'Sum', 60),
    ('etl_bytes', 'etl', 'bytes_read', 'Sum', 300),
    ('etl_bytes', 'etl', 'bytes_written', 'Sum', 300),
    ('etl_records', 'etl', 'records_read', 'Sum', 300)),
p AS (SELECT c.chart, c.statistic, m.source, m.metric, m.value,
             make_timestamp(epoch_us(m.ts) - epoch_us(m.ts) % (c.period * 1000000)) AS period_start
      FROM ops_metrics m JOIN charts c ON m.source = c.source AND m.metric = c.metric
      WHERE m.value IS NOT NULL),
sums AS (SELECT chart, period_start, source, metric, statistic, sum(value) AS value
         FROM p WHERE statistic = 'Sum' GROUP BY 1, 2, 3, 4, 5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY chart, period_start, source, metric ORDER BY value) AS rn,
                     count(*) OVER (PARTITION BY chart, period_start, source, metric) AS n
           FROM p WHERE statistic = 'p99')
SELECT chart, period_start, source, metric, statistic, value FROM sums
UNION ALL
SELECT chart, period_start, source, metric, statistic, value FROM ranked WHERE rn = ceil(0.99 * n)
