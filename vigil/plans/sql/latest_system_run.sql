-- Newest done system run per report type and creation day; ties go to the larger id.
WITH ranked AS (
  SELECT t.code AS report_code, CAST(timezone('UTC', r.created_datetime) AS DATE) AS created_date,
         r.id AS run_id, r.start_date,
         row_number() OVER (PARTITION BY t.code, CAST(timezone('UTC', r.created_datetime) AS DATE)
                            ORDER BY r.created_datetime DESC, r.id DESC) AS rn
  FROM report_runs r JOIN report_types t ON t.id = r.report_type_id
  WHERE r.initiator = 'system' AND r.status = 'done'
)
SELECT report_code, created_date, run_id, start_date FROM ranked WHERE rn = 1
ORDER BY report_code, created_date
