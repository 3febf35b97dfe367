-- Mean seconds of done, finished runs per report type; 120 without any.
SELECT t.code AS report_code,
       coalesce(avg((epoch_us(r.finished_datetime) - epoch_us(r.created_datetime)) / 1e6), 120.0) AS mean_seconds
FROM report_types t
LEFT JOIN report_runs r
  ON r.report_type_id = t.id AND r.status = 'done' AND r.finished_datetime IS NOT NULL
GROUP BY t.code
ORDER BY t.code
