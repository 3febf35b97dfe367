-- Distinct list codes of each payment whose hits are an array or missing.
SELECT msg_partition, msg_offset, coalesce(list_codes, []) AS list_codes
FROM resp_payments
WHERE hs IS NULL OR json_type(hs) = 'ARRAY'
