SELECT category, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount_dec) AS DOUBLE) AS sales_amount,
       count(*) AS transactions, count(DISTINCT product_id) AS products_sold
FROM matched_sales GROUP BY category
