-- Envelopes of every valid batch: fields as text, partition and offset typed.
SELECT batch_id, record_index, in_ts_text, out_ts_text, in_text, out_text,
       kafka_partition, p_text, kafka_offset, in_headers, out_headers
FROM g
