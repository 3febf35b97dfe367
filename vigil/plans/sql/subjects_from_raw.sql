-- Hit counters keyed on the raw hit values of accepted envelopes in the period.
SELECT x.list_code_raw AS list_code, x.name_raw AS name_figurant, x.group_raw AS president_group,
       CAST(json_extract(x.h, '$.autoLogin') AS VARCHAR) AS auto_login,
       CASE WHEN json_type(x.phrases) = 'ARRAY'
            THEN array_to_string(list_filter(json_extract_string(x.phrases, '$[*]'), lambda p: p IS NOT NULL), ';')
            ELSE '' END AS exclusion_phrase,
       count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE x.resolution = 'allow'))::BIGINT AS total_allow,
       (count(*) FILTER (WHERE x.resolution = 'review'))::BIGINT AS total_review,
       (count(*) FILTER (WHERE x.resolution = 'deny'))::BIGINT AS total_deny,
       (count(*) FILTER (WHERE x.bypassed))::BIGINT AS total_bypass
FROM hits_res x JOIN results r ON r.batch_id = x.batch_id AND r.record_index = x.record_index
WHERE r.date >= DATE '2025-03-01' AND r.date < DATE '2025-03-31'
GROUP BY ALL
