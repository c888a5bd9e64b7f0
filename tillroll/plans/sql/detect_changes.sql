SELECT product_id, batch_id, product_name, category, price, changed FROM changes_products
