SELECT CAST(r.batch_id AS INTEGER) AS batch_id, r.raw_rows, coalesce(b.n, 0) AS bronze_rows,
       coalesce(b.n, 0) - coalesce(s.n, 0) AS redelivered_rows, coalesce(s.n, 0) AS silver_rows,
       coalesce(m.n, 0) AS matched_rows, CAST(coalesce(m.units, 0) AS BIGINT) AS matched_units
FROM (SELECT batch_id, count(*) AS raw_rows FROM raw_transactions GROUP BY batch_id) r
LEFT JOIN (SELECT batch_id, count(*) AS n FROM bronze_transactions GROUP BY batch_id) b ON b.batch_id = r.batch_id
LEFT JOIN (SELECT batch_id, count(*) AS n FROM silver_transactions GROUP BY batch_id) s ON s.batch_id = r.batch_id
LEFT JOIN (SELECT batch_id, count(*) AS n, sum(quantity) AS units FROM matched_sales GROUP BY batch_id) m ON m.batch_id = r.batch_id
