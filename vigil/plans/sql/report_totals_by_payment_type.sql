SELECT
       count(*) FILTER (WHERE true)::BIGINT AS total,
       count(*) FILTER (WHERE resolution = 'empty')::BIGINT AS total_without_result,
       count(*) FILTER (WHERE resolution <> 'empty')::BIGINT AS total_with_result,
       count(*) FILTER (WHERE resolution = 'allow')::BIGINT AS total_allow,
       count(*) FILTER (WHERE resolution = 'review')::BIGINT AS total_review,
       count(*) FILTER (WHERE resolution = 'deny')::BIGINT AS total_deny,
       count(*) FILTER (WHERE resolution = 'bypass')::BIGINT AS total_bypass,
       count(*) FILTER (WHERE payment_type = 'Входящий' AND true)::BIGINT AS i_total,
       count(*) FILTER (WHERE payment_type = 'Входящий' AND resolution = 'empty')::BIGINT AS i_total_without_result,
       count(*) FILTER (WHERE payment_type = 'Входящий' AND resolution <> 'empty')::BIGINT AS i_total_with_result,
       count(*) FILTER (WHERE payment_type = 'Входящий' AND resolution = 'allow')::BIGINT AS i_total_allow,
       count(*) FILTER (WHERE payment_type = 'Входящий' AND resolution = 'review')::BIGINT AS i_total_review,
       count(*) FILTER (WHERE payment_type = 'Входящий' AND resolution = 'deny')::BIGINT AS i_total_deny,
       count(*) FILTER (WHERE payment_type = 'Входящий' AND resolution = 'bypass')::BIGINT AS i_total_bypass,
       count(*) FILTER (WHERE payment_type = 'Исходящий' AND true)::BIGINT AS o_total,
       count(*) FILTER (WHERE payment_type = 'Исходящий' AND resolution = 'empty')::BIGINT AS o_total_without_result,
       count(*) FILTER (WHERE payment_type = 'Исходящий' AND resolution <> 'empty')::BIGINT AS o_total_with_result,
       count(*) FILTER (WHERE payment_type = 'Исходящий' AND resolution = 'allow')::BIGINT AS o_total_allow,
       count(*) FILTER (WHERE payment_type = 'Исходящий' AND resolution = 'review')::BIGINT AS o_total_review,
       count(*) FILTER (WHERE payment_type = 'Исходящий' AND resolution = 'deny')::BIGINT AS o_total_deny,
       count(*) FILTER (WHERE payment_type = 'Исходящий' AND resolution = 'bypass')::BIGINT AS o_total_bypass,
       count(*) FILTER (WHERE payment_type = 'Транзитный' AND true)::BIGINT AS t_total,
       count(*) FILTER (WHERE payment_type = 'Транзитный' AND resolution = 'empty')::BIGINT AS t_total_without_result,
       count(*) FILTER (WHERE payment_type = 'Транзитный' AND resolution <> 'empty')::BIGINT AS t_total_with_result,
       count(*) FILTER (WHERE payment_type = 'Транзитный' AND resolution = 'allow')::BIGINT AS t_total_allow,
       count(*) FILTER (WHERE payment_type = 'Транзитный' AND resolution = 'review')::BIGINT AS t_total_review,
       count(*) FILTER (WHERE payment_type = 'Транзитный' AND resolution = 'deny')::BIGINT AS t_total_deny,
       count(*) FILTER (WHERE payment_type = 'Транзитный' AND resolution = 'bypass')::BIGINT AS t_total_bypass,
       count(*) FILTER (WHERE payment_type = 'Межфилиальный' AND true)::BIGINT AS m_total,
       count(*) FILTER (WHERE payment_type = 'Межфилиальный' AND resolution = 'empty')::BIGINT AS m_total_without_result,
       count(*) FILTER (WHERE payment_type = 'Межфилиальный' AND resolution <> 'empty')::BIGINT AS m_total_with_result,
       count(*) FILTER (WHERE payment_type = 'Межфилиальный' AND resolution = 'allow')::BIGINT AS m_total_allow,
       count(*) FILTER (WHERE payment_type = 'Межфилиальный' AND resolution = 'review')::BIGINT AS m_total_review,
       count(*) FILTER (WHERE payment_type = 'Межфилиальный' AND resolution = 'deny')::BIGINT AS m_total_deny,
       count(*) FILTER (WHERE payment_type = 'Межфилиальный' AND resolution = 'bypass')::BIGINT AS m_total_bypass,
       count(*) FILTER (WHERE payment_type = 'Внутрифилиальный' AND true)::BIGINT AS v_total,
       count(*) FILTER (WHERE payment_type = 'Внутрифилиальный' AND resolution = 'empty')::BIGINT AS v_total_without_result,
       count(*) FILTER (WHERE payment_type = 'Внутрифилиальный' AND resolution <> 'empty')::BIGINT AS v_total_with_result,
       count(*) FILTER (WHERE payment_type = 'Внутрифилиальный' AND resolution = 'allow')::BIGINT AS v_total_allow,
       count(*) FILTER (WHERE payment_type = 'Внутрифилиальный' AND resolution = 'review')::BIGINT AS v_total_review,
       count(*) FILTER (WHERE payment_type = 'Внутрифилиальный' AND resolution = 'deny')::BIGINT AS v_total_deny,
       count(*) FILTER (WHERE payment_type = 'Внутрифилиальный' AND resolution = 'bypass')::BIGINT AS v_total_bypass
FROM results WHERE date >= DATE '2025-03-01' AND date < DATE '2025-03-31'
