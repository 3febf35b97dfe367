-- Shared tail of the facts prefix: hit counters per (list, payment) with the payment type.
, pp AS (
  SELECT h.list_code, h.result_id, r.payment_type,
         count(*) FILTER (WHERE h.resolution = 'allow' AND h.is_bypass <> 'yes') AS allow_n,
         count(*) FILTER (WHERE h.resolution = 'review' AND h.is_bypass <> 'yes') AS review_n,
         count(*) FILTER (WHERE h.resolution = 'deny' AND h.is_bypass <> 'yes') AS deny_n,
         count(*) FILTER (WHERE h.is_bypass = 'yes') AS bypass_n
  FROM hits h JOIN results r ON r.result_id = h.result_id AND r.date = h.date
  WHERE h.date >= DATE '2025-03-01' AND h.date < DATE '2025-03-31' AND h.list_code IS NOT NULL
  GROUP BY h.list_code, h.result_id, r.payment_type
)
