-- Messages per second per topic in five-minute windows aligned to the hour, repeats included.
WITH m AS (
  SELECT 'payments' AS topic, timezone('UTC', msg_ts) AS ts FROM payment_messages
  UNION ALL
  SELECT 'responses', timezone('UTC', msg_ts) FROM screening_responses
), c AS (
  SELECT topic, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, count(*)::BIGINT AS messages
  FROM m GROUP BY ALL
)
SELECT topic, window_start, messages, messages / 300.0 AS rate,
       CASE WHEN messages / 300.0 > 1500 THEN 'critical' WHEN messages / 300.0 > 1300 THEN 'warning'
            ELSE 'normal' END AS level
FROM c ORDER BY topic, window_start
