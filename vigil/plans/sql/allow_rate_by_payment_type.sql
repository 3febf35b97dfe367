, detail AS (
  SELECT payment_type, count(*)::BIGINT AS total_with_list, sum(allow_n)::BIGINT AS total_allow,
         sum(review_n)::BIGINT AS total_review, sum(bypass_n)::BIGINT AS total_bypass
  FROM pp GROUP BY payment_type
), rows AS (
  SELECT * FROM detail
  UNION ALL
  SELECT NULL, sum(total_with_list)::BIGINT, sum(total_allow)::BIGINT, sum(total_review)::BIGINT,
         sum(total_bypass)::BIGINT FROM detail
)
SELECT *, CASE WHEN total_with_list = 0 THEN NULL
               ELSE round(CAST(total_allow AS DECIMAL(38, 6)) * 100 / total_with_list, 1) END::DOUBLE AS allow_pct
FROM rows
