WITH l AS (SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS period_start,
                  regexp_extract(message, '([0-9]+) records written', 1) AS n
           FROM function_logs WHERE source = 'processor')
SELECT period_start, count(*) FILTER (WHERE n <> '') AS batches,
       coalesce(sum(CASE WHEN n <> '' THEN CAST(n AS BIGINT) END), 0)::BIGINT AS records
FROM l GROUP BY 1
