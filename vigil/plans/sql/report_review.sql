SELECT r.result_id AS transaction_id, r.result_id || ':' || h.hit_index AS figurant_id,
       r.result_id || ':' || h.hit_index || ':' || m.match_index AS match_id, r.corr_id,
       r.output_timestamp AS message_timestamp, m.algorithm, m.match_value, m.match_payment_field,
       m.match_payment_value, h.list_code, h.name_figurant, h.president_group, h.auto_login, h.has_exclusion,
       h.exclusion_phrase, h.exclusion_name_list, h.is_bypass, r.resolution AS transaction_resolution,
       h.resolution AS figurant_resolution, r.payment_type, r.amount, r.payer_inn, r.payer_name, r.receiver_name,
       r.payment_purpose, 1 AS rn
FROM matches m
JOIN hits h ON h.result_id = m.result_id AND h.hit_index = m.hit_index AND h.date = m.date
JOIN results r ON r.result_id = m.result_id AND r.date = m.date
WHERE m.date = DATE '2025-03-15' AND r.resolution <> 'empty'
