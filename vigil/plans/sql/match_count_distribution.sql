SELECT CAST(match_count AS INTEGER) AS match_count, count(*)::BIGINT AS hits,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS share_pct
FROM hits GROUP BY match_count ORDER BY match_count
