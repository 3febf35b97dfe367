SELECT result_id, date, corr_id, resolution FROM results
WHERE date >= DATE '2025-03-01' AND date < DATE '2025-03-31' ORDER BY result_id
