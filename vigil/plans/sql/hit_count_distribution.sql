SELECT CAST(hit_count AS INTEGER) AS hit_count, count(*)::BIGINT AS payments,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS share_pct
FROM results GROUP BY hit_count ORDER BY hit_count
