SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS period_start, source,
       count(*) FILTER (WHERE strpos(message, 'ERROR') > 0) AS value
FROM function_logs GROUP BY 1, 2
