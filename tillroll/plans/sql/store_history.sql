SELECT store_id, store_name, location, last_modified_on AS valid_from,
       lead(last_modified_on) OVER (PARTITION BY store_id ORDER BY batch_id) AS valid_to,
       lead(last_modified_on) OVER (PARTITION BY store_id ORDER BY batch_id) IS NULL AS is_current
FROM changes_stores WHERE changed
