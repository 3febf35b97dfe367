SELECT list_code, payment_type, count(*)::BIGINT AS payments,
       count(*) FILTER (WHERE resolution = 'review')::BIGINT AS reviewed
FROM (SELECT unnest(list_codes) AS list_code, payment_type, resolution FROM results
      WHERE date >= DATE '2025-03-01' AND date < DATE '2025-03-31')
GROUP BY ALL ORDER BY list_code, payment_type
