SELECT error_code, CAST(NULL AS TIMESTAMP) AS hour_start, count(*)::BIGINT AS errors FROM dead
WHERE received_at >= TIMESTAMP '2025-03-30 00:00:00' AND received_at < TIMESTAMP '2025-03-31 00:00:00'
GROUP BY error_code ORDER BY error_code
