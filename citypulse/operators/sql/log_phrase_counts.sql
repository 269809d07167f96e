SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS period_start,
       count(*) FILTER (WHERE strpos(message, 'records written') > 0) AS value
FROM function_logs WHERE source = 'processor' GROUP BY 1
