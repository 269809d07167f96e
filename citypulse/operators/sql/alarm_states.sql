WITH b AS (SELECT epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi FROM ops_metrics),
rules(alarm, src, met, stat, secs, thr, above, n, missing_breaches) AS (VALUES
    ('ingestion_errors', 'ingest', 'errors', 'sum', 300, 5.0, true, 2, false),
    ('processor_errors', 'processor', 'errors', 'sum', 300, 5.0, true, 2, false),
    ('api_5xx', 'api', 'errors_5xx', 'sum', 300, 10.0, true, 2, false),
    ('consumer_lag', 'stream', 'iterator_age_ms', 'p99', 60, 60000.0, true, 3, false),
    ('stall', 'processor', 'invocations', 'sum', 3600, 1.0, false, 1, true)),
grid AS (SELECT r.*, unnest(generate_series(b.lo - b.lo % (r.secs * 1000000::BIGINT), b.hi - b.hi % (r.secs * 1000000::BIGINT), r.secs * 1000000::BIGINT)) AS p
         FROM b, rules r),
pts AS (SELECT r.alarm, r.stat, epoch_us(m.ts) - epoch_us(m.ts) % (r.secs * 1000000::BIGINT) AS p, m.value
        FROM ops_metrics m JOIN rules r ON m.source = r.src AND m.metric = r.met WHERE m.value IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY alarm, p ORDER BY value) AS rn, count(*) OVER (PARTITION BY alarm, p) AS cnt FROM pts),
vals AS (SELECT alarm, p, sum(value) AS value FROM pts WHERE stat = 'sum' GROUP BY 1, 2
         UNION ALL SELECT alarm, p, value FROM ranked WHERE stat = 'p99' AND rn = ceil(0.99 * cnt)),
e AS (SELECT g.alarm, g.secs, g.p, g.n, v.value,
             CASE WHEN v.value IS NULL THEN g.missing_breaches
                  WHEN g.above THEN v.value > g.thr ELSE v.value < g.thr END AS br
      FROM grid g LEFT JOIN vals v ON g.alarm = v.alarm AND g.p = v.p),
runs AS (SELECT *, sum(CASE WHEN br THEN 1 ELSE 0 END) OVER (PARTITION BY alarm ORDER BY p ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS last3,
                   sum(CASE WHEN br THEN 1 ELSE 0 END) OVER (PARTITION BY alarm ORDER BY p ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS last2
         FROM e)
SELECT alarm, make_timestamp(p) AS period_start, CAST(secs AS INTEGER) AS period_seconds, value,
       CASE WHEN (n = 1 AND br) OR (n = 2 AND last2 = 2) OR (n = 3 AND last3 = 3) THEN 'ALARM' ELSE 'OK' END AS state
FROM runs
