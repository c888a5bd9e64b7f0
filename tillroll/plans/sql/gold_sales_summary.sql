SELECT transaction_date, product_id, product_name, category, store_id, store_name, location,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue,
       count(*) AS transactions,
       CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_price_per_product,
       CAST(sum(amount_dec) AS DOUBLE) AS sales_amount
FROM matched_sales
GROUP BY transaction_date, product_id, product_name, category, store_id, store_name, location
