-- The results of the latest correlation id before as_of, over the seven days before it.
, wanted AS (
  SELECT corr_id FROM results WHERE output_timestamp < TIMESTAMP '2025-03-31 00:00:00'
  ORDER BY output_timestamp DESC, result_id LIMIT 1
)
SELECT result_id, corr_id, output_timestamp, resolution, list_codes
FROM results
WHERE corr_id = (SELECT corr_id FROM wanted)
  AND output_timestamp >= TIMESTAMP '2025-03-24 00:00:00' AND output_timestamp < TIMESTAMP '2025-03-31 00:00:00'
ORDER BY output_timestamp DESC, result_id
