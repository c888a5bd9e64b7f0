SELECT product_id, product_name, category, price, last_modified_on FROM silver_products
