-- Runs whose removal date is before the as_of date.
SELECT count(*) FILTER (WHERE remove_date < DATE '2025-03-31')::BIGINT AS runs_removed FROM report_runs
