-- Interpolated median and 95th percentile of finished runs created in the week before as_of.
SELECT count(*)::BIGINT AS runs,
       quantile_cont((epoch_us(finished_datetime) - epoch_us(created_datetime)) / 1e6, 0.5) AS p50_seconds,
       quantile_cont((epoch_us(finished_datetime) - epoch_us(created_datetime)) / 1e6, 0.95) AS p95_seconds
FROM report_runs
WHERE finished_datetime IS NOT NULL
  AND timezone('UTC', created_datetime) >= TIMESTAMP '2025-03-24 00:00:00'
  AND timezone('UTC', created_datetime) < TIMESTAMP '2025-03-31 00:00:00'
