SELECT list_code,
       count(*)::BIGINT AS total_with_list,
       0::BIGINT AS total_without_list,
       sum(allow_n)::BIGINT AS total_allow,
       sum(review_n)::BIGINT AS total_review,
       sum(deny_n)::BIGINT AS total_deny,
       sum(bypass_n)::BIGINT AS total_bypass,
       count(*) FILTER (WHERE payment_type = 'Входящий')::BIGINT AS i_total_with_list,
       0::BIGINT AS i_total_without_list,
       coalesce(sum(allow_n) FILTER (WHERE payment_type = 'Входящий'), 0)::BIGINT AS i_total_allow,
       coalesce(sum(review_n) FILTER (WHERE payment_type = 'Входящий'), 0)::BIGINT AS i_total_review,
       coalesce(sum(deny_n) FILTER (WHERE payment_type = 'Входящий'), 0)::BIGINT AS i_total_deny,
       coalesce(sum(bypass_n) FILTER (WHERE payment_type = 'Входящий'), 0)::BIGINT AS i_total_bypass,
       count(*) FILTER (WHERE payment_type = 'Исходящий')::BIGINT AS o_total_with_list,
       0::BIGINT AS o_total_without_list,
       coalesce(sum(allow_n) FILTER (WHERE payment_type = 'Исходящий'), 0)::BIGINT AS o_total_allow,
       coalesce(sum(review_n) FILTER (WHERE payment_type = 'Исходящий'), 0)::BIGINT AS o_total_review,
       coalesce(sum(deny_n) FILTER (WHERE payment_type = 'Исходящий'), 0)::BIGINT AS o_total_deny,
       coalesce(sum(bypass_n) FILTER (WHERE payment_type = 'Исходящий'), 0)::BIGINT AS o_total_bypass,
       count(*) FILTER (WHERE payment_type = 'Транзитный')::BIGINT AS t_total_with_list,
       0::BIGINT AS t_total_without_list,
       coalesce(sum(allow_n) FILTER (WHERE payment_type = 'Транзитный'), 0)::BIGINT AS t_total_allow,
       coalesce(sum(review_n) FILTER (WHERE payment_type = 'Транзитный'), 0)::BIGINT AS t_total_review,
       coalesce(sum(deny_n) FILTER (WHERE payment_type = 'Транзитный'), 0)::BIGINT AS t_total_deny,
       coalesce(sum(bypass_n) FILTER (WHERE payment_type = 'Транзитный'), 0)::BIGINT AS t_total_bypass,
       count(*) FILTER (WHERE payment_type = 'Межфилиальный')::BIGINT AS m_total_with_list,
       0::BIGINT AS m_total_without_list,
       coalesce(sum(allow_n) FILTER (WHERE payment_type = 'Межфилиальный'), 0)::BIGINT AS m_total_allow,
       coalesce(sum(review_n) FILTER (WHERE payment_type = 'Межфилиальный'), 0)::BIGINT AS m_total_review,
       coalesce(sum(deny_n) FILTER (WHERE payment_type = 'Межфилиальный'), 0)::BIGINT AS m_total_deny,
       coalesce(sum(bypass_n) FILTER (WHERE payment_type = 'Межфилиальный'), 0)::BIGINT AS m_total_bypass,
       count(*) FILTER (WHERE payment_type = 'Внутрифилиальный')::BIGINT AS v_total_with_list,
       0::BIGINT AS v_total_without_list,
       coalesce(sum(allow_n) FILTER (WHERE payment_type = 'Внутрифилиальный'), 0)::BIGINT AS v_total_allow,
       coalesce(sum(review_n) FILTER (WHERE payment_type = 'Внутрифилиальный'), 0)::BIGINT AS v_total_review,
       coalesce(sum(deny_n) FILTER (WHERE payment_type = 'Внутрифилиальный'), 0)::BIGINT AS v_total_deny,
       coalesce(sum(bypass_n) FILTER (WHERE payment_type = 'Внутрифилиальный'), 0)::BIGINT AS v_total_bypass
FROM pp GROUP BY list_code ORDER BY list_code
