SELECT transaction_date, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount_dec) AS DOUBLE) AS sales_amount,
       count(*) AS transactions, count(DISTINCT customer_id) AS customers
FROM matched_sales GROUP BY transaction_date
