SELECT product_id, product_name, category, CAST(price_dec AS DOUBLE) AS price, batch_id, extracted_at FROM t_products WHERE price_dec >= 0
