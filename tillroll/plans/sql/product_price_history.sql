SELECT product_id, product_name, category, price, last_modified_on AS valid_from,
       lead(last_modified_on) OVER (PARTITION BY product_id ORDER BY batch_id) AS valid_to,
       lead(last_modified_on) OVER (PARTITION BY product_id ORDER BY batch_id) IS NULL AS is_current
FROM changes_products WHERE changed
