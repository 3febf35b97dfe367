SELECT result_id, corr_id, list_codes FROM results
WHERE output_timestamp >= TIMESTAMP '2025-03-01 00:00:00' AND output_timestamp < TIMESTAMP '2025-03-31 00:00:00'
  AND list_has_any(list_codes, ['4201', '2002'])
