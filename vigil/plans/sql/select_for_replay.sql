-- Every dead letter with a known input partition and offset, as an envelope again.
SELECT batch_id, record_index, kafka_partition, kafka_offset, error_code,
       coalesce(corr_id, json_extract_string(out_doc, '$.corrId'), 'record_' || record_index) AS corr_id,
       in_ts_text, out_ts_text, in_text, out_text, p_text, o_text, in_headers, out_headers, received_at
FROM checked
WHERE error_code IS NOT NULL AND kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
