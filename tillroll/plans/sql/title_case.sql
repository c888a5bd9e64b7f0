SELECT product_name, array_to_string(list_transform(string_split(product_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product_name_title,
       category, array_to_string(list_transform(string_split(category, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category_title
FROM raw_products
