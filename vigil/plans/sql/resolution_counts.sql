SELECT resolution, count(*)::BIGINT AS payments FROM results WHERE date = DATE '2025-03-15' GROUP BY resolution
ORDER BY resolution
