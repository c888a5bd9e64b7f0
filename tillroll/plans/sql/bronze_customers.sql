SELECT * FROM bronze_customers
