SELECT count(*) FILTER (WHERE CAST(created_date AS DATE) = DATE '2025-03-30')::BIGINT AS today,
       count(*) FILTER (WHERE created_date >= date_trunc('week', DATE '2025-03-30'))::BIGINT AS this_week,
       count(*) FILTER (WHERE created_date >= date_trunc('month', DATE '2025-03-30'))::BIGINT AS this_month
FROM results WHERE created_date < TIMESTAMP '2025-03-31 00:00:00'
