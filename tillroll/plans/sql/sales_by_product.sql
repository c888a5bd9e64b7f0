SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount_dec) AS DOUBLE) AS sales_amount, count(*) AS transactions
FROM matched_sales GROUP BY product_id, product_name, category
