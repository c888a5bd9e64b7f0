SELECT category, count(*) AS products, min(price) AS min_price, max(price) AS max_price,
       CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_price,
       stddev_samp(price) AS stddev_price, quantile_cont(price, 0.5) AS median_price
FROM silver_products GROUP BY category
