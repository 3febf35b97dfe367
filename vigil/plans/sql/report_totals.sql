SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE resolution = 'empty')::BIGINT AS total_without_result,
       count(*) FILTER (WHERE resolution <> 'empty')::BIGINT AS total_with_result,
       count(*) FILTER (WHERE resolution = 'allow')::BIGINT AS total_allow,
       count(*) FILTER (WHERE resolution = 'review')::BIGINT AS total_review,
       count(*) FILTER (WHERE resolution = 'deny')::BIGINT AS total_deny,
       count(*) FILTER (WHERE resolution = 'bypass')::BIGINT AS total_bypass
FROM results WHERE date >= DATE '2025-03-01' AND date < DATE '2025-03-31'
