SELECT g.entity, g.key, CAST(g.batch_id AS INTEGER) AS batch_id,
       CASE WHEN g.batch_id = g.first THEN 'insert' WHEN c.changed IS NULL THEN 'retained'
            WHEN c.changed THEN 'update' ELSE 'unchanged' END AS action
FROM (SELECT 'product' AS entity, f.key, f.first, b.batch_id
      FROM (SELECT product_id AS key, min(batch_id) AS first FROM changes_products GROUP BY product_id) f
      JOIN (SELECT DISTINCT batch_id FROM raw_products) b ON b.batch_id >= f.first) g
LEFT JOIN (SELECT product_id AS key, batch_id, changed FROM changes_products) c ON c.key = g.key AND c.batch_id = g.batch_id
UNION ALL
SELECT g.entity, g.key, CAST(g.batch_id AS INTEGER),
       CASE WHEN g.batch_id = g.first THEN 'insert' WHEN c.changed IS NULL THEN 'retained'
            WHEN c.changed THEN 'update' ELSE 'unchanged' END
FROM (SELECT 'store' AS entity, f.key, f.first, b.batch_id
      FROM (SELECT store_id AS key, min(batch_id) AS first FROM changes_stores GROUP BY store_id) f
      JOIN (SELECT DISTINCT batch_id FROM raw_stores) b ON b.batch_id >= f.first) g
LEFT JOIN (SELECT store_id AS key, batch_id, changed FROM changes_stores) c ON c.key = g.key AND c.batch_id = g.batch_id
UNION ALL
SELECT g.entity, g.key, CAST(g.batch_id AS INTEGER),
       CASE WHEN g.batch_id = g.first THEN 'insert' WHEN c.batch_id IS NULL THEN 'retained' ELSE 'update' END
FROM (SELECT 'customer' AS entity, f.key, f.first, b.batch_id
      FROM (SELECT customer_id AS key, min(batch_id) AS first FROM picks_customers GROUP BY customer_id) f
      JOIN (SELECT DISTINCT batch_id FROM raw_customers) b ON b.batch_id >= f.first) g
LEFT JOIN (SELECT customer_id AS key, batch_id FROM picks_customers) c ON c.key = g.key AND c.batch_id = g.batch_id
