-- Shared prefix: the ingest of screening_batches stated in SQL.
-- latest copy per batch id -> valid batches -> envelopes -> checks -> results, hits, matches.
WITH b AS (
  SELECT batch_id, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_valid(body) THEN body END AS body
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY received_at DESC, body DESC NULLS LAST) AS rn
        FROM screening_batches)
  WHERE rn = 1
), valid AS (
  SELECT batch_id, received_at, json_extract(body, '$[*]') AS arr
  FROM b
  WHERE json_type(body) = 'ARRAY' AND json_array_length(body) > 0
    AND json_extract_string(body, '$[0].input_timestamp') IS NOT NULL
), env AS (
  SELECT batch_id, received_at, unnest(arr) AS e, unnest(range(1, len(arr) + 1)) AS record_index FROM valid
), f AS (
  SELECT batch_id, CAST(record_index AS INTEGER) AS record_index, received_at,
         json_extract_string(e, '$.input_timestamp') AS in_ts_text,
         json_extract_string(e, '$.output_timestamp') AS out_ts_text,
         json_extract_string(e, '$.input_json') AS in_text,
         json_extract_string(e, '$.output_json') AS out_text,
         json_extract_string(e, '$.input_kafka_partition') AS p_text,
         json_extract_string(e, '$.input_kafka_offset') AS o_text,
         json_extract_string(e, '$.input_kafka_headers') AS in_headers,
         json_extract_string(e, '$.output_kafka_headers') AS out_headers
  FROM env
), g AS (
  SELECT *,
         make_timestamp((epoch_us(try_cast(in_ts_text AS TIMESTAMP)) + 500) // 1000 * 1000) AS input_timestamp,
         make_timestamp((epoch_us(try_cast(out_ts_text AS TIMESTAMP)) + 500) // 1000 * 1000) AS output_timestamp,
         CASE WHEN p_text IS NULL THEN -1
              WHEN regexp_full_match(p_text, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(p_text) AS INTEGER) END AS kafka_partition,
         CASE WHEN o_text IS NULL THEN -1
              WHEN regexp_full_match(o_text, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(o_text) AS BIGINT) END AS kafka_offset,
         CASE WHEN json_valid(out_text) THEN CAST(out_text AS JSON) END AS out_doc,
         CASE WHEN json_valid(in_text) THEN CAST(in_text AS JSON) END AS in_doc
  FROM f
), hit_rows AS (
  SELECT batch_id, record_index, unnest(json_extract(out_doc, '$.searchCheckResultKCKH[*]')) AS h,
         unnest(range(CAST(json_array_length(json_extract(out_doc, '$.searchCheckResultKCKH')) AS BIGINT))) AS hit_index
  FROM g WHERE json_type(json_extract(out_doc, '$.searchCheckResultKCKH')) = 'ARRAY'
), hit_fields AS (
  SELECT batch_id, record_index, CAST(hit_index AS INTEGER) AS hit_index, h,
         json_extract_string(h, '$.listCode') AS list_code_raw,
         json_extract_string(h, '$.nameFigurant') AS name_raw,
         json_extract_string(h, '$.presidentGroup') AS group_raw,
         json_extract_string(h, '$.autoLogin') AS auto_text,
         json_extract(h, '$.searchCheckResultsExclusionList') AS excl,
         json_extract(h, '$.searchCheckResultsExclusionList.phrasesToExclude') AS phrases,
         json_extract(h, '$.searchCheckResultsExclusionList.nameList') AS name_list,
         json_extract_string(h, '$.bypassName') AS bypass_raw,
         json_extract(h, '$.match') AS m
  FROM hit_rows
), hits_all AS (
  SELECT *,
         coalesce(auto_text = 'true', false) AS auto_login,
         coalesce(json_type(excl) = 'OBJECT' AND len(json_keys(excl)) > 0, false) AS excluded,
         coalesce(json_type(phrases) = 'ARRAY' AND json_array_length(phrases) > 0, false) AS has_exclusion,
         bypass_raw IS NOT NULL AND bypass_raw <> '' AS bypassed,
         nullif(trim(bypass_raw, ' '), '') AS bypass_name,
         CASE WHEN json_type(phrases) = 'ARRAY'
              THEN array_to_string(list_filter(json_extract_string(phrases, '$[*]'), lambda x: x IS NOT NULL), '; ')
              ELSE '' END AS exclusion_phrase,
         coalesce(CAST(name_list AS VARCHAR), '') AS exclusion_name_list,
         (auto_text IS NULL OR auto_text IN ('true', 'false')) AS auto_valid,
         (json_extract(h, '$.searchCheckResultsExclusionList.phrasesToExclude') IS NOT NULL
            AND coalesce(json_type(phrases), 'NULL') <> 'ARRAY')
           OR (m IS NOT NULL AND coalesce(json_type(m), 'NULL') <> 'ARRAY') AS shape_bad
  FROM hit_fields
), hits_res AS (
  SELECT *,
         CASE WHEN coalesce(group_raw, 'none') IN ('full', 'none') AND NOT auto_login AND NOT excluded THEN 'review'
              WHEN coalesce(group_raw, 'none') IN ('part', 'full', 'none') THEN 'allow'
              ELSE 'unknown' END AS resolution
  FROM hits_all
), match_rows AS (
  SELECT batch_id, record_index, hit_index, unnest(json_extract(m, '$[*]')) AS mj,
         unnest(range(CAST(json_array_length(m) AS BIGINT))) AS match_index
  FROM hits_res WHERE json_type(m) = 'ARRAY'
), match_fields AS (
  SELECT batch_id, record_index, hit_index, CAST(match_index AS INTEGER) AS match_index,
         json_extract_string(mj, '$.algorithm') AS algorithm_raw,
         json_extract_string(mj, '$.value') AS value_raw,
         json_extract_string(mj, '$.paymentField') AS field_raw,
         json_extract_string(mj, '$.paymentValue') AS pvalue_raw
  FROM match_rows
), per_env AS (
  SELECT g.batch_id, g.record_index,
         count(h.hit_index) AS n_hits,
         bool_and(h.bypassed) AS all_bypassed,
         bool_or(h.bypassed) AS any_bypassed,
         bool_or(NOT h.bypassed AND h.resolution = 'deny') AS any_deny,
         bool_or(NOT h.bypassed AND h.resolution = 'review') AS any_review,
         bool_or(NOT h.bypassed AND h.resolution = 'allow') AS any_allow,
         bool_or(NOT h.auto_valid) AS bad_auto,
         bool_or(h.shape_bad) AS bad_shape,
         list_sort(list_distinct(list(h.list_code_raw) FILTER (WHERE h.list_code_raw IS NOT NULL))) AS list_codes
  FROM g LEFT JOIN hits_res h ON h.batch_id = g.batch_id AND h.record_index = g.record_index
  GROUP BY g.batch_id, g.record_index
), long_alg AS (
  SELECT DISTINCT batch_id, record_index FROM match_fields WHERE length(algorithm_raw) > 100
), checked AS (
  SELECT g.*, p.*,
         json_extract_string(g.out_doc, '$.headerInfo.corrId') AS corr_id,
         json_extract_string(g.in_doc, '$.paymentInfo.paymentType') AS payment_type_raw,
         json_extract_string(g.in_doc, '$.paymentInfo.amount') AS amount_raw,
         CASE
           WHEN g.in_ts_text IS NULL OR g.out_ts_text IS NULL OR g.in_text IS NULL OR g.out_text IS NULL THEN 'PARAM_NULL'
           WHEN g.input_timestamp IS NULL OR g.output_timestamp IS NULL THEN '22007'
           WHEN g.kafka_partition IS NULL OR g.kafka_offset IS NULL THEN '22P02'
           WHEN g.out_doc IS NULL THEN '22023'
           WHEN json_extract(g.out_doc, '$.searchCheckResultKCKH') IS NOT NULL
                AND coalesce(json_type(json_extract(g.out_doc, '$.searchCheckResultKCKH')), 'NULL') <> 'ARRAY' THEN '22023'
           WHEN json_extract_string(g.in_doc, '$.paymentInfo.amount') IS NOT NULL
                AND NOT regexp_full_match(json_extract_string(g.in_doc, '$.paymentInfo.amount'),
                    '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*')
                THEN '22P02'
           WHEN coalesce(p.bad_auto, false) THEN '22P02'
           WHEN length(json_extract_string(g.out_doc, '$.headerInfo.corrId')) > 100
                OR length(json_extract_string(g.in_doc, '$.paymentInfo.paymentType')) > 20 THEN '22001'
           WHEN json_extract_string(g.out_doc, '$.headerInfo.corrId') IS NULL
                OR json_extract_string(g.in_doc, '$.paymentInfo.paymentType') IS NULL THEN '23502'
           WHEN coalesce(p.bad_shape, false) THEN '22023'
           WHEN EXISTS (SELECT 1 FROM long_alg l WHERE l.batch_id = g.batch_id AND l.record_index = g.record_index)
                THEN '22001'
         END AS error_code
  FROM g JOIN per_env p USING (batch_id, record_index)
), results AS (
  SELECT batch_id || ':' || record_index AS result_id, batch_id, record_index,
         CAST(output_timestamp AS DATE) AS date, corr_id, input_timestamp, output_timestamp,
         coalesce(payment_type_raw, '') AS payment_type,
         CASE WHEN n_hits = 0 THEN 'empty' WHEN all_bypassed THEN 'bypass' WHEN any_deny THEN 'deny'
              WHEN any_review THEN 'review' WHEN any_allow THEN 'allow' ELSE 'empty' END AS resolution,
         CASE WHEN n_hits = 0 THEN 'empty' WHEN any_bypassed THEN 'yes' ELSE 'no' END AS has_bypass,
         coalesce(list_codes, []) AS list_codes,
         trim(amount_raw) AS amount,
         coalesce(json_extract_string(in_doc, '$.payerInfo.payerInn'), '') AS payer_inn,
         coalesce(json_extract_string(in_doc, '$.payerInfo.payerName'), '') AS payer_name,
         coalesce(json_extract_string(in_doc, '$.receiverInfo.receiverName'), '') AS receiver_name,
         coalesce(json_extract_string(in_doc, '$.paymentInfo.paymentPurpose'), '') AS payment_purpose,
         coalesce(json_extract_string(in_doc, '$.payerInfo.payerAccountInfo.payerAccountNumber'), '') AS payer_account_number,
         received_at AS created_date, n_hits AS hit_count
  FROM checked WHERE error_code IS NULL
), hits AS (
  SELECT r.result_id, h.hit_index, r.date, r.output_timestamp AS timestamp,
         coalesce(h.list_code_raw, '') AS list_code, coalesce(h.name_raw, '') AS name_figurant,
         coalesce(h.group_raw, '') AS president_group, h.auto_login, h.resolution, h.bypass_name,
         CASE WHEN h.bypass_name IS NOT NULL THEN 'yes' ELSE 'no' END AS is_bypass,
         h.has_exclusion, h.exclusion_phrase, h.exclusion_name_list,
         CASE WHEN json_type(h.m) = 'ARRAY' THEN json_array_length(h.m) ELSE 0 END AS match_count
  FROM hits_res h JOIN results r ON r.batch_id = h.batch_id AND r.record_index = h.record_index
), matches AS (
  SELECT r.result_id, m.hit_index, m.match_index, r.date, r.output_timestamp AS timestamp,
         coalesce(m.algorithm_raw, 'unknown') AS algorithm, coalesce(m.value_raw, '') AS match_value,
         coalesce(m.field_raw, '') AS match_payment_field, coalesce(m.pvalue_raw, '') AS match_payment_value
  FROM match_fields m JOIN results r ON r.batch_id = m.batch_id AND r.record_index = m.record_index
), dead AS (
  SELECT batch_id, record_index, error_code,
         coalesce(corr_id, json_extract_string(out_doc, '$.corrId'), 'record_' || record_index) AS corr_id,
         in_text AS input_json, out_text AS output_json, kafka_partition, kafka_offset, received_at
  FROM checked WHERE error_code IS NOT NULL
)
