SELECT * FROM pairs ORDER BY corr_id
