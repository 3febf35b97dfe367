SELECT result_id, hit_index, match_index, date, algorithm, match_value, match_payment_field, match_payment_value
FROM matches
