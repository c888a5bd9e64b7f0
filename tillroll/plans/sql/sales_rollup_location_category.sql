SELECT location, category, CAST(grouping(location) + grouping(category) AS INTEGER) AS level,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount_dec) AS DOUBLE) AS sales_amount
FROM matched_sales GROUP BY ROLLUP (location, category)
