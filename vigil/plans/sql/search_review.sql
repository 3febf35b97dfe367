-- Review rows of the period (no drill-down predicate given), newest first.
SELECT r.result_id || ':' || m.hit_index || ':' || m.match_index AS match_id, r.corr_id,
       r.output_timestamp AS message_timestamp, m.match_value, r.receiver_name
FROM matches m
JOIN hits h ON h.result_id = m.result_id AND h.hit_index = m.hit_index AND h.date = m.date
JOIN results r ON r.result_id = m.result_id AND r.date = m.date
WHERE m.date >= DATE '2025-03-01' AND m.date < DATE '2025-03-31' AND r.resolution <> 'empty'
ORDER BY message_timestamp DESC, match_id
