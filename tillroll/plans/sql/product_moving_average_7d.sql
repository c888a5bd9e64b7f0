SELECT d.product_id, d.transaction_date, d.units,
       (SELECT CAST(sum(quantity) AS DOUBLE) FROM matched_sales m
         WHERE m.product_id = d.product_id
           AND m.transaction_date BETWEEN d.transaction_date - INTERVAL 6 DAY AND d.transaction_date) / 7.0 AS avg_units_7d
FROM (SELECT product_id, transaction_date, CAST(sum(quantity) AS BIGINT) AS units
      FROM matched_sales GROUP BY product_id, transaction_date) d
