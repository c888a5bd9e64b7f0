SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue, count(transaction_id) AS transactions,
       CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_price_per_product
FROM matched_sales GROUP BY product_id
