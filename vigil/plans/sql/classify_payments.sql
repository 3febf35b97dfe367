-- Payment resolution from its hits: empty, bypass, then review over allow.
SELECT msg_partition, msg_offset,
       CASE WHEN hs IS NULL THEN 'empty'
            WHEN json_type(hs) <> 'ARRAY' THEN NULL
            WHEN n_hits = 0 THEN 'empty'
            WHEN all_bypassed THEN 'bypass'
            WHEN any_review THEN 'review'
            WHEN any_allow THEN 'allow'
            ELSE 'empty' END AS resolution
FROM resp_payments
