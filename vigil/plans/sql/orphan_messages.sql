, orphans AS (
  SELECT 'payments' AS topic, corr_id, msg_ts, msg_partition, msg_offset FROM p
  WHERE corr_id NOT IN (SELECT corr_id FROM pairs)
  UNION ALL
  SELECT 'responses', corr_id, msg_ts, msg_partition, msg_offset FROM r
  WHERE corr_id NOT IN (SELECT corr_id FROM pairs)
)
SELECT *, CASE WHEN (SELECT count(*) FROM orphans) <= 10 THEN 'normal'
               WHEN (SELECT count(*) FROM orphans) <= 100 THEN 'warning' ELSE 'critical' END AS level
FROM orphans ORDER BY topic, corr_id
