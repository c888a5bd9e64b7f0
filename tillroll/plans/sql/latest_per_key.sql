SELECT product_id, product_name, category, price, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
           ORDER BY batch_id DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM bronze_products) WHERE rn = 1
