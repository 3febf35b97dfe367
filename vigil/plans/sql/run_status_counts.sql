-- Runs per status created in the day before 2025-03-31 00:00 UTC.
SELECT status, count(*)::BIGINT AS runs
FROM report_runs
WHERE timezone('UTC', created_datetime) >= TIMESTAMP '2025-03-30 00:00:00'
  AND timezone('UTC', created_datetime) < TIMESTAMP '2025-03-31 00:00:00'
GROUP BY status
ORDER BY status
