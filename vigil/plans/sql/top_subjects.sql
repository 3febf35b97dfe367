SELECT h.name_figurant, count(*)::BIGINT AS matches
FROM matches m
JOIN hits h ON h.result_id = m.result_id AND h.hit_index = m.hit_index AND h.date = m.date
JOIN results r ON r.result_id = m.result_id AND r.date = m.date
WHERE r.output_timestamp >= TIMESTAMP '2025-03-24 00:00:00' AND r.output_timestamp < TIMESTAMP '2025-03-31 00:00:00'
GROUP BY h.name_figurant
ORDER BY matches DESC, h.name_figurant
LIMIT 10
