SELECT entity, CAST(batch_id AS INTEGER) AS batch_id, rule, count(*) AS rejected_rows FROM (
  SELECT 'product' AS entity, batch_id, rule FROM labelled_products WHERE rule IS NOT NULL
  UNION ALL SELECT 'store', batch_id, rule FROM labelled_stores WHERE rule IS NOT NULL
  UNION ALL SELECT 'customer', batch_id, rule FROM labelled_customers WHERE rule IS NOT NULL
  UNION ALL SELECT 'transaction', batch_id, rule FROM labelled_transactions WHERE rule IS NOT NULL)
GROUP BY ALL
