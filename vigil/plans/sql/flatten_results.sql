SELECT result_id, date, corr_id, input_timestamp, output_timestamp, payment_type, resolution, has_bypass, list_codes,
       amount, payer_inn, payer_name, receiver_name, payment_purpose
FROM results
