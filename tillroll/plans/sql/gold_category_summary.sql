SELECT category, count(product_name) AS product_count,
       CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue
FROM silver_products GROUP BY category
