-- The last day's operations over 300 seconds, slowest first.
SELECT id, operation_code, timezone('UTC', begin_time) AS begin_time, duration_ms, status
FROM operation_log
WHERE timezone('UTC', begin_time) >= TIMESTAMP '2025-03-30 00:00:00'
  AND timezone('UTC', begin_time) < TIMESTAMP '2025-03-31 00:00:00'
  AND duration_ms > 300000
ORDER BY duration_ms DESC, id
