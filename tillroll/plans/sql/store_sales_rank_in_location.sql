SELECT store_id, location, CAST(amount AS DOUBLE) AS sales_amount,
       CAST(rank() OVER (PARTITION BY location ORDER BY amount DESC) AS INTEGER) AS rank_in_location,
       count(*) OVER (PARTITION BY location) AS stores_in_location
FROM (SELECT store_id, location, sum(amount_dec) AS amount FROM matched_sales GROUP BY store_id, location)
