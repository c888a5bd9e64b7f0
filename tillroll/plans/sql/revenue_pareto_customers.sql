SELECT CAST(decile AS INTEGER) AS decile, count(*) AS customers, CAST(sum(monetary) AS DOUBLE) AS sales_amount,
       CAST(sum(sum(monetary)) OVER (ORDER BY decile) AS DOUBLE) / CAST(sum(sum(monetary)) OVER () AS DOUBLE) AS cumulative_share
FROM (SELECT monetary, ceil(10.0 * row_number() OVER (ORDER BY monetary DESC, customer_id) / count(*) OVER ()) AS decile
      FROM (SELECT customer_id, sum(amount_dec) AS monetary FROM matched_sales GROUP BY customer_id))
GROUP BY decile
