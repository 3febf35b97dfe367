SELECT DISTINCT payment_type FROM results WHERE date = DATE '2025-03-15' ORDER BY payment_type
