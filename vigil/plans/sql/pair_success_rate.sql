, w AS (
  SELECT time_bucket(INTERVAL 5 MINUTES, p.msg_ts) AS window_start,
         count(*) FILTER (WHERE x.corr_id IS NOT NULL)::BIGINT AS paired,
         count(*) FILTER (WHERE x.corr_id IS NULL)::BIGINT AS failed
  FROM p LEFT JOIN pairs x ON x.corr_id = p.corr_id
  GROUP BY ALL
)
SELECT window_start, paired, failed, 100.0 * paired / (paired + failed) AS rate,
       CASE WHEN 100.0 * paired / (paired + failed) > 98 THEN 'normal'
            WHEN 100.0 * paired / (paired + failed) >= 95 THEN 'warning' ELSE 'critical' END AS level
FROM w ORDER BY window_start
