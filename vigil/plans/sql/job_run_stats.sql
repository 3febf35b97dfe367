-- Per job with runs started in the week before as_of.
SELECT j.jobid, j.jobname, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE r.status = 'succeeded')::BIGINT AS succeeded,
       count(*) FILTER (WHERE r.status = 'failed')::BIGINT AS failed,
       avg((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6) AS mean_seconds,
       max(timezone('UTC', r.end_time)) AS last_end
FROM cron_job_runs r JOIN cron_jobs j ON j.jobid = r.jobid
WHERE timezone('UTC', r.start_time) >= TIMESTAMP '2025-03-24 00:00:00'
  AND timezone('UTC', r.start_time) < TIMESTAMP '2025-03-31 00:00:00'
GROUP BY j.jobid, j.jobname
ORDER BY j.jobid
