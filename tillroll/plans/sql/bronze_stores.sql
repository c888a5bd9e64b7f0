SELECT * FROM bronze_stores
