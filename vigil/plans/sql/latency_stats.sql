, d AS (
  SELECT CAST(input_timestamp AS DATE) AS date,
         (epoch_us(output_timestamp) - epoch_us(input_timestamp)) / 1000.0 AS delay
  FROM pairs
)
SELECT date, count(*)::BIGINT AS pairs, avg(delay) AS mean_ms,
       quantile_cont(delay, 0.5) AS p50_ms, quantile_cont(delay, 0.95) AS p95_ms, quantile_cont(delay, 0.99) AS p99_ms,
       count(*) FILTER (WHERE delay > 2000)::BIGINT AS over_2s,
       count(*) FILTER (WHERE delay > 10000)::BIGINT AS over_10s
FROM d GROUP BY date ORDER BY date
