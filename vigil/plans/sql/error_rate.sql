, w AS (
  SELECT time_bucket(INTERVAL 5 MINUTES, received_at) AS window_start, count(*)::BIGINT AS processed,
         count(*) FILTER (WHERE error_code IS NOT NULL)::BIGINT AS rejected
  FROM checked GROUP BY ALL
)
SELECT window_start, processed, rejected, 100.0 * rejected / processed AS rate,
       CASE WHEN 100.0 * rejected / processed > 1 THEN 'critical' ELSE 'normal' END AS level
FROM w ORDER BY window_start
