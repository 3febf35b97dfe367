-- Shared prefix: the hit and payment rules over the raw responses topic,
-- one response per broker position, only values that parse as JSON.
WITH resp AS (
  SELECT msg_partition, msg_offset,
         json_extract(CAST(value AS JSON), '$.searchCheckResultKCKH') AS hs
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset) AS rn
        FROM screening_responses WHERE json_valid(value))
  WHERE rn = 1
), resp_hit_rows AS (
  SELECT msg_partition, msg_offset, unnest(json_extract(hs, '$[*]')) AS h,
         unnest(range(CAST(json_array_length(hs) AS BIGINT))) AS hit_index
  FROM resp WHERE json_type(hs) = 'ARRAY'
), resp_hit_fields AS (
  SELECT msg_partition, msg_offset, CAST(hit_index AS INTEGER) AS hit_index,
         json_extract_string(h, '$.listCode') AS list_code_raw,
         json_extract_string(h, '$.presidentGroup') AS group_raw,
         json_extract_string(h, '$.autoLogin') AS auto_text,
         json_extract_string(h, '$.bypassName') AS bypass_raw,
         json_extract(h, '$.searchCheckResultsExclusionList') AS excl,
         json_extract(h, '$.searchCheckResultsExclusionList.phrasesToExclude') AS phrases,
         json_extract(h, '$.searchCheckResultsExclusionList.nameList') AS name_list
  FROM resp_hit_rows
), resp_hits AS (
  SELECT *,
         CASE WHEN coalesce(group_raw, 'none') IN ('full', 'none') AND NOT coalesce(auto_text = 'true', false)
                   AND NOT coalesce(json_type(excl) = 'OBJECT' AND len(json_keys(excl)) > 0, false) THEN 'review'
              WHEN coalesce(group_raw, 'none') IN ('part', 'full', 'none') THEN 'allow'
              ELSE 'unknown' END AS resolution,
         bypass_raw IS NOT NULL AND bypass_raw <> '' AS bypassed
  FROM resp_hit_fields
), resp_payments AS (
  SELECT r.msg_partition, r.msg_offset, r.hs,
         count(h.hit_index) AS n_hits,
         bool_and(h.bypassed) AS all_bypassed,
         bool_or(h.bypassed) AS any_bypassed,
         bool_or(NOT h.bypassed AND h.resolution = 'review') AS any_review,
         bool_or(NOT h.bypassed AND h.resolution = 'allow') AS any_allow,
         list_sort(list_distinct(list(h.list_code_raw) FILTER (WHERE h.list_code_raw IS NOT NULL))) AS list_codes
  FROM resp r LEFT JOIN resp_hits h ON h.msg_partition = r.msg_partition AND h.msg_offset = r.msg_offset
  GROUP BY r.msg_partition, r.msg_offset, r.hs
)
