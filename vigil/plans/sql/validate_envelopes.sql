SELECT batch_id, record_index,
       CASE WHEN in_ts_text IS NULL OR out_ts_text IS NULL OR in_text IS NULL OR out_text IS NULL THEN 'PARAM_NULL' END
         AS error_code,
       CASE WHEN in_ts_text IS NULL THEN 'input_timestamp' WHEN out_ts_text IS NULL THEN 'output_timestamp'
            WHEN in_text IS NULL THEN 'input_json' WHEN out_text IS NULL THEN 'output_json' END AS null_field
FROM g
