-- Whether any hit of a payment carries a bypass name.
SELECT msg_partition, msg_offset,
       CASE WHEN hs IS NULL THEN 'empty'
            WHEN json_type(hs) <> 'ARRAY' THEN NULL
            WHEN n_hits = 0 THEN 'empty'
            WHEN any_bypassed THEN 'yes'
            ELSE 'no' END AS has_bypass
FROM resp_payments
