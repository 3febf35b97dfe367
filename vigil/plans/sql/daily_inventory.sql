, counts AS (
  SELECT 'results' AS table_name, date, count(*)::BIGINT AS row_count FROM results GROUP BY date
  UNION ALL SELECT 'hits', date, count(*)::BIGINT FROM hits GROUP BY date
  UNION ALL SELECT 'matches', date, count(*)::BIGINT FROM matches GROUP BY date
)
SELECT table_name, date, CAST(date + 1 AS DATE) AS next_day, row_count, date < DATE '2025-03-31' - 365 AS expired
FROM counts
