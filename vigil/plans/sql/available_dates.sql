-- First and last creation date of done system runs; the as_of date when there are none.
SELECT coalesce(min(d), DATE '2025-03-31') AS first_date,
       coalesce(max(d), DATE '2025-03-31') AS last_date,
       coalesce(max(d), DATE '2025-03-31') AS default_date
FROM (SELECT CAST(timezone('UTC', created_datetime) AS DATE) AS d
      FROM report_runs WHERE initiator = 'system' AND status = 'done')
