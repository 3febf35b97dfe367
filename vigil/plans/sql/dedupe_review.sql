, review AS (
  SELECT r.corr_id, h.list_code, h.name_figurant, m.match_payment_field, m.match_value
  FROM matches m
  JOIN hits h ON h.result_id = m.result_id AND h.hit_index = m.hit_index AND h.date = m.date
  JOIN results r ON r.result_id = m.result_id AND r.date = m.date
  WHERE m.date >= DATE '2025-03-01' AND m.date < DATE '2025-03-31' AND r.resolution <> 'empty'
)
SELECT corr_id, list_code, name_figurant, match_payment_field, match_value, count(*)::BIGINT AS copies,
       (count(*) - 1)::BIGINT AS duplicates
FROM review GROUP BY ALL HAVING count(*) > 1
