SELECT store_id, store_name, location, last_modified_on FROM silver_stores
