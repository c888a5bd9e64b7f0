SELECT product_id, price, CAST(price_dec AS DOUBLE) AS price_value FROM t_products
