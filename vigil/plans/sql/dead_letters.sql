SELECT batch_id, record_index, error_code, corr_id, input_json, output_json, kafka_partition, kafka_offset FROM dead
