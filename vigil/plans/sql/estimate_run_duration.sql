-- Expected run duration from the longest done run of the same type and length.
WITH runs AS (
  SELECT id, report_type_id, status, finished_datetime,
         (coalesce(end_date, start_date) - start_date + 1)::INTEGER AS days,
         (epoch_us(finished_datetime) - epoch_us(created_datetime)) / 1e6 AS secs
  FROM report_runs
), longest AS (
  SELECT report_type_id, days, max(secs) AS m
  FROM runs WHERE status = 'done' AND finished_datetime IS NOT NULL
  GROUP BY report_type_id, days
)
SELECT r.id AS run_id, r.days,
       CASE
         WHEN (CASE WHEN l.m < 10 THEN l1.m ELSE l.m END) IS NULL THEN 120.0
         ELSE (CASE WHEN l.m < 10 THEN l1.m ELSE l.m END) * r.days
       END AS estimate_seconds
FROM runs r
LEFT JOIN longest l ON l.report_type_id = r.report_type_id AND l.days = r.days
LEFT JOIN longest l1 ON l1.report_type_id = r.report_type_id AND l1.days = 1
ORDER BY run_id
