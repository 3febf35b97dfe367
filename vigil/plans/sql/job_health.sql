-- Per job: last run, seven-day statistics and health, first match wins.
WITH runs AS (
  SELECT * FROM cron_job_runs WHERE timezone('UTC', start_time) <= TIMESTAMP '2025-03-31 00:00:00'
), last AS (
  SELECT jobid, start_time, status, return_message, end_time,
         row_number() OVER (PARTITION BY jobid ORDER BY start_time DESC, runid DESC) AS rn
  FROM runs
), week AS (
  SELECT jobid, count(*)::BIGINT AS runs_7d,
         count(*) FILTER (WHERE status = 'failed')::BIGINT AS failures_7d,
         avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS mean_seconds_7d
  FROM runs
  WHERE timezone('UTC', start_time) >= TIMESTAMP '2025-03-24 00:00:00'
    AND timezone('UTC', start_time) < TIMESTAMP '2025-03-31 00:00:00'
  GROUP BY jobid
), joined AS (
  SELECT j.jobid, j.jobname, j.active,
         coalesce(timezone('UTC', l.start_time), TIMESTAMP '1970-01-01 00:00:00') AS last_start,
         coalesce(l.status, 'never_run') AS last_status,
         CASE WHEN l.jobid IS NULL THEN 'N/A' ELSE l.return_message END AS last_message,
         coalesce((epoch_us(l.end_time) - epoch_us(l.start_time)) / 1e6, 0.0) AS last_seconds,
         coalesce(w.runs_7d, 0)::BIGINT AS runs_7d,
         coalesce(w.failures_7d, 0)::BIGINT AS failures_7d,
         w.mean_seconds_7d
  FROM cron_jobs j
  LEFT JOIN last l ON l.jobid = j.jobid AND l.rn = 1
  LEFT JOIN week w ON w.jobid = j.jobid
)
SELECT jobid, jobname, last_start, last_status, last_message, last_seconds, runs_7d, failures_7d, mean_seconds_7d,
       CASE
         WHEN NOT coalesce(active, false) THEN 'DISABLED'
         WHEN last_status = 'failed' THEN 'ERROR'
         WHEN last_start < TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 25 HOURS THEN 'STALE'
         WHEN last_status = 'succeeded' THEN 'OK'
         ELSE 'UNKNOWN'
       END AS health
FROM joined
ORDER BY jobid
