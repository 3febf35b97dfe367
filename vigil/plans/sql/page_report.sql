, rows AS (
  SELECT r.result_id || ':' || m.hit_index || ':' || m.match_index AS match_id, r.output_timestamp AS message_timestamp,
         r.corr_id
  FROM matches m
  JOIN hits h ON h.result_id = m.result_id AND h.hit_index = m.hit_index AND h.date = m.date
  JOIN results r ON r.result_id = m.result_id AND r.date = m.date
  WHERE m.date = DATE '2025-03-15' AND r.resolution <> 'empty'
)
SELECT match_id, message_timestamp, corr_id, (SELECT count(*) FROM rows)::BIGINT AS total_records,
       (SELECT count(*) FROM rows) > 100 AS has_more
FROM rows ORDER BY message_timestamp, match_id LIMIT 100
