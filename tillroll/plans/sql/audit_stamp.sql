SELECT store_id, store_name, location, extracted_at AS last_modified_on, batch_id FROM raw_stores
