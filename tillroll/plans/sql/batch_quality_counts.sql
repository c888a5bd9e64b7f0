SELECT entity, CAST(batch_id AS INTEGER) AS batch_id, raw_rows, rejected_rows,
       raw_rows - rejected_rows - bronze_rows AS duplicate_rows, bronze_rows
FROM (
  SELECT 'product' AS entity, r.batch_id, r.raw_rows, r.rejected_rows, coalesce(b.n, 0) AS bronze_rows
  FROM (SELECT batch_id, count(*) AS raw_rows, count(rule) AS rejected_rows FROM labelled_products GROUP BY batch_id) r
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM bronze_products GROUP BY batch_id) b ON b.batch_id = r.batch_id
  UNION ALL
  SELECT 'store', r.batch_id, r.raw_rows, r.rejected_rows, coalesce(b.n, 0)
  FROM (SELECT batch_id, count(*) AS raw_rows, count(rule) AS rejected_rows FROM labelled_stores GROUP BY batch_id) r
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM bronze_stores GROUP BY batch_id) b ON b.batch_id = r.batch_id
  UNION ALL
  SELECT 'customer', r.batch_id, r.raw_rows, r.rejected_rows, coalesce(b.n, 0)
  FROM (SELECT batch_id, count(*) AS raw_rows, count(rule) AS rejected_rows FROM labelled_customers GROUP BY batch_id) r
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM bronze_customers GROUP BY batch_id) b ON b.batch_id = r.batch_id
  UNION ALL
  SELECT 'transaction', r.batch_id, r.raw_rows, r.rejected_rows, coalesce(b.n, 0)
  FROM (SELECT batch_id, count(*) AS raw_rows, count(rule) AS rejected_rows FROM labelled_transactions GROUP BY batch_id) r
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM bronze_transactions GROUP BY batch_id) b ON b.batch_id = r.batch_id
)
