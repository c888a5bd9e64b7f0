SELECT store_id,
       coalesce(trim(array_to_string(list_transform(string_split(store_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' '), 'UNKNOWN') AS store_name,
       coalesce(trim(array_to_string(list_transform(string_split(location, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' '), 'UNKNOWN') AS location,
       batch_id
FROM raw_stores
