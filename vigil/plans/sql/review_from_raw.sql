-- Review rows of the day read from the raw hit and payment JSON, empty payments included.
, raw_rows AS (
  SELECT r.result_id || ':' || x.hit_index || ':' || mf.match_index AS match_id, r.corr_id,
         r.resolution AS transaction_resolution,
         CASE WHEN json_type(x.phrases) = 'ARRAY'
              THEN array_to_string(list_filter(json_extract_string(x.phrases, '$[*]'), lambda p: p IS NOT NULL), ';')
              ELSE '' END AS exclusion_phrase,
         coalesce(json_extract_string(x.h, '$.searchCheckResultsExclusionList.nameList'), '') AS exclusion_name_list,
         json_extract_string(x.h, '$.autoLogin') AS auto_login,
         json_extract_string(g.in_doc, '$.paymentInfo.amount') AS amount,
         CASE WHEN json_type(json_extract(g.in_doc, '$.payerInfo.documents')) = 'ARRAY'
              THEN array_to_string(list_filter(json_extract_string(g.in_doc, '$.payerInfo.documents[*].documentType'),
                                               lambda d: d IS NOT NULL), ';')
              ELSE '' END AS document_types
  FROM match_fields mf
  JOIN hits_res x ON x.batch_id = mf.batch_id AND x.record_index = mf.record_index AND x.hit_index = mf.hit_index
  JOIN results r ON r.batch_id = mf.batch_id AND r.record_index = mf.record_index
  JOIN g ON g.batch_id = mf.batch_id AND g.record_index = mf.record_index
  WHERE r.date = DATE '2025-03-15'
)
SELECT match_id, corr_id, transaction_resolution, exclusion_phrase, exclusion_phrase <> '' AS has_exclusion,
       exclusion_name_list, auto_login, amount, coalesce(document_types, '') AS document_types
FROM raw_rows
