WITH p AS (SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS period_start, source, metric, value
           FROM ops_metrics WHERE value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY period_start, source, metric ORDER BY value) AS rn,
                count(*) OVER (PARTITION BY period_start, source, metric) AS n
      FROM p)
SELECT period_start, source, metric, value FROM r WHERE rn = ceil(0.99 * n)
