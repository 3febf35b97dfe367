-- Review rows of the day in page order, in batches of 1000; a batch is invalid at its
-- first row whose corr_id or subject name is not well-formed XML character data.
, rv AS (
  SELECT r.result_id || ':' || m.hit_index || ':' || m.match_index AS match_id, r.output_timestamp AS message_timestamp,
         r.corr_id, h.name_figurant
  FROM matches m
  JOIN hits h ON h.result_id = m.result_id AND h.hit_index = m.hit_index AND h.date = m.date
  JOIN results r ON r.result_id = m.result_id AND r.date = m.date
  WHERE m.date = DATE '2025-03-15' AND r.resolution <> 'empty'
), cells AS (
  SELECT row_number() OVER (ORDER BY message_timestamp, match_id) AS n,
         unnest([1, 2]) AS pos, unnest([corr_id, name_figurant]) AS x
  FROM rv
), cell_errors AS (
  SELECT n, pos,
         CASE WHEN regexp_matches(x, '[\x00-\x08\x0B\x0C\x0E-\x1F]')
                THEN 'illegal character code ' || ascii(regexp_extract(x, '[\x00-\x08\x0B\x0C\x0E-\x1F]'))
              WHEN contains(x, '<') THEN 'unescaped ''<'''
              WHEN contains(regexp_replace(x, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);', '', 'g'), '&')
                THEN 'unescaped ''&'''
              WHEN contains(x, ']]>') THEN ''']]>'' in text'
         END AS err
  FROM cells
), row_errors AS (
  SELECT n, (n - 1) // 1000 + 1 AS batch_number, arg_min(err, pos) FILTER (WHERE err IS NOT NULL) AS err
  FROM cell_errors GROUP BY n
)
SELECT batch_number::BIGINT AS batch_number, min(n)::BIGINT AS first_row, max(n)::BIGINT AS last_row,
       count(err) = 0 AS valid,
       CASE WHEN count(err) > 0
            THEN 'row ' || min(n) FILTER (WHERE err IS NOT NULL) || ': ' || arg_min(err, n) FILTER (WHERE err IS NOT NULL)
       END AS error
FROM row_errors GROUP BY batch_number ORDER BY batch_number
