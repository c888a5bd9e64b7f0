SELECT 'product' AS entity, s.product_id AS key, CAST(l.last_batch_id AS INTEGER) AS last_batch_id, s.last_modified_on
FROM silver_products s JOIN (SELECT product_id, max(batch_id) AS last_batch_id FROM bronze_products GROUP BY product_id) l
  ON l.product_id = s.product_id
WHERE l.last_batch_id < (SELECT max(batch_id) FROM raw_products)
UNION ALL
SELECT 'store', s.store_id, CAST(l.last_batch_id AS INTEGER), s.last_modified_on
FROM silver_stores s JOIN (SELECT store_id, max(batch_id) AS last_batch_id FROM bronze_stores GROUP BY store_id) l
  ON l.store_id = s.store_id
WHERE l.last_batch_id < (SELECT max(batch_id) FROM raw_stores)
UNION ALL
SELECT 'customer', s.customer_id, CAST(l.last_batch_id AS INTEGER), s.last_modified_on
FROM silver_customers s JOIN (SELECT customer_id, max(batch_id) AS last_batch_id FROM bronze_customers GROUP BY customer_id) l
  ON l.customer_id = s.customer_id
WHERE l.last_batch_id < (SELECT max(batch_id) FROM raw_customers)
