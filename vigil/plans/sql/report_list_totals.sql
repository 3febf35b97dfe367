SELECT list_code, count(DISTINCT result_id)::BIGINT AS total_with_list, 0::BIGINT AS total_without_list,
       count(*) FILTER (WHERE resolution = 'allow' AND is_bypass <> 'yes')::BIGINT AS total_allow,
       count(*) FILTER (WHERE resolution = 'review' AND is_bypass <> 'yes')::BIGINT AS total_review,
       count(*) FILTER (WHERE resolution = 'deny' AND is_bypass <> 'yes')::BIGINT AS total_deny,
       count(*) FILTER (WHERE is_bypass = 'yes')::BIGINT AS total_bypass
FROM hits WHERE date >= DATE '2025-03-01' AND date < DATE '2025-03-31'
GROUP BY list_code ORDER BY list_code
