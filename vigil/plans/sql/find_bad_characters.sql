-- Cells of the first 1000 review rows of the day (page order) holding code points
-- below 32 other than tab, LF and CR, with those code points in order.
, rv AS (
  SELECT r.result_id || ':' || m.hit_index || ':' || m.match_index AS match_id, r.output_timestamp AS message_timestamp,
         r.corr_id, m.algorithm, m.match_value, m.match_payment_field, m.match_payment_value, h.list_code,
         h.name_figurant, h.president_group, h.exclusion_phrase, h.exclusion_name_list, h.is_bypass,
         r.resolution AS transaction_resolution, h.resolution AS figurant_resolution, r.payment_type, r.amount,
         r.payer_inn, r.payer_name, r.receiver_name, r.payment_purpose
  FROM matches m
  JOIN hits h ON h.result_id = m.result_id AND h.hit_index = m.hit_index AND h.date = m.date
  JOIN results r ON r.result_id = m.result_id AND r.date = m.date
  WHERE m.date = DATE '2025-03-15' AND r.resolution <> 'empty'
), numbered AS (
  SELECT * FROM (SELECT row_number() OVER (ORDER BY message_timestamp, match_id) AS n, * FROM rv) WHERE n <= 1000
), cells AS (
  SELECT n, corr_id,
         unnest(['corr_id', 'algorithm', 'match_value', 'match_payment_field', 'match_payment_value', 'list_code',
                 'name_figurant', 'president_group', 'exclusion_phrase', 'exclusion_name_list', 'is_bypass',
                 'transaction_resolution', 'figurant_resolution', 'payment_type', 'amount', 'payer_inn',
                 'payer_name', 'receiver_name', 'payment_purpose']) AS field,
         unnest([corr_id, algorithm, match_value, match_payment_field, match_payment_value, list_code,
                 name_figurant, president_group, exclusion_phrase, exclusion_name_list, is_bypass,
                 transaction_resolution, figurant_resolution, payment_type, amount, payer_inn,
                 payer_name, receiver_name, payment_purpose]) AS value
  FROM numbered
)
SELECT n::BIGINT AS row_number, corr_id, field, left(value, 100) AS preview,
       array_to_string(list_transform(regexp_extract_all(value, '[\x00-\x08\x0B\x0C\x0E-\x1F]'),
                                      lambda c: CAST(ascii(c) AS VARCHAR)), ',') AS codes
FROM cells WHERE regexp_matches(value, '[\x00-\x08\x0B\x0C\x0E-\x1F]')
ORDER BY row_number, field
