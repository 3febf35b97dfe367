-- The twenty latest scheduler runs before as_of, with duration.
SELECT r.runid, j.jobname, r.status, timezone('UTC', r.start_time) AS start_time,
       (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 AS seconds, r.return_message
FROM cron_job_runs r JOIN cron_jobs j ON j.jobid = r.jobid
WHERE timezone('UTC', r.start_time) < TIMESTAMP '2025-03-31 00:00:00'
ORDER BY r.start_time DESC, r.runid DESC
LIMIT 20
