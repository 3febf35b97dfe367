-- Operation-log rows that began more than 365 days before as_of.
SELECT count(*)::BIGINT AS deleted
FROM operation_log
WHERE timezone('UTC', begin_time) < TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 365 DAYS
