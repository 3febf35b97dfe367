, detail AS (
  SELECT list_code, payment_type, count(*)::BIGINT AS total_with_list, sum(allow_n)::BIGINT AS total_allow,
         sum(review_n)::BIGINT AS total_review, sum(deny_n)::BIGINT AS total_deny, sum(bypass_n)::BIGINT AS total_bypass
  FROM pp GROUP BY list_code, payment_type
)
SELECT list_code, payment_type, 0 AS level, total_with_list, total_allow, total_review, total_deny, total_bypass FROM detail
UNION ALL
SELECT list_code, NULL, 1, sum(total_with_list)::BIGINT, sum(total_allow)::BIGINT, sum(total_review)::BIGINT,
       sum(total_deny)::BIGINT, sum(total_bypass)::BIGINT FROM detail GROUP BY list_code
UNION ALL
SELECT NULL, NULL, 2, sum(total_with_list)::BIGINT, sum(total_allow)::BIGINT, sum(total_review)::BIGINT,
       sum(total_deny)::BIGINT, sum(total_bypass)::BIGINT FROM detail
