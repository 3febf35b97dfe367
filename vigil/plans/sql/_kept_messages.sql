-- Shared prefix: one message per topic and correlation id, the smallest (msg_ts, partition, offset).
WITH p_all AS (
  SELECT json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.headerInfo.corrId') AS corr_id,
         timezone('UTC', msg_ts) AS msg_ts, msg_partition, msg_offset, value
  FROM payment_messages
), r_all AS (
  SELECT json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.headerInfo.corrId') AS corr_id,
         timezone('UTC', msg_ts) AS msg_ts, msg_partition, msg_offset, value
  FROM screening_responses
), p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY corr_id ORDER BY msg_ts, msg_partition, msg_offset) AS rn
    FROM p_all WHERE corr_id IS NOT NULL) WHERE rn = 1
), r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY corr_id ORDER BY msg_ts, msg_partition, msg_offset) AS rn
    FROM r_all WHERE corr_id IS NOT NULL) WHERE rn = 1
), pairs AS (
  SELECT p.corr_id, p.msg_ts AS input_timestamp, r.msg_ts AS output_timestamp,
         p.msg_partition AS input_kafka_partition, p.msg_offset AS input_kafka_offset,
         p.value AS input_json, r.value AS output_json
  FROM p JOIN r ON p.corr_id = r.corr_id
   AND r.msg_ts BETWEEN p.msg_ts - INTERVAL 5 MINUTES AND p.msg_ts + INTERVAL 5 MINUTES
)
