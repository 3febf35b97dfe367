-- Operations per code and status begun in the 24 hours before as_of.
SELECT operation_code, status, count(*)::BIGINT AS operations
FROM operation_log
WHERE timezone('UTC', begin_time) >= TIMESTAMP '2025-03-30 00:00:00'
  AND timezone('UTC', begin_time) < TIMESTAMP '2025-03-31 00:00:00'
GROUP BY operation_code, status
ORDER BY operation_code, status
