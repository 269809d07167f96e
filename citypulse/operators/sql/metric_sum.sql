SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS period_start, source, metric,
       sum(value) AS value
FROM ops_metrics WHERE value IS NOT NULL
GROUP BY 1, 2, 3
