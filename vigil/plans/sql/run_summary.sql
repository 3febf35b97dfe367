-- Run totals over creation dates 2025-03-01 to 2025-03-31 inclusive.
SELECT count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'done')::BIGINT AS done,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS failed,
       count(DISTINCT CAST(timezone('UTC', created_datetime) AS DATE))::BIGINT AS days
FROM report_runs
WHERE CAST(timezone('UTC', created_datetime) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
