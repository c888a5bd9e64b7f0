-- Bronze and silver layers over the raw extracts, written for DuckDB.
-- Each report's own file adds its final SELECT after these common definitions.
t_products AS (
  SELECT *,
         trim(product_id, ' ') AS id_text,
         trim(price, ' ') AS price_text,
         CASE WHEN regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_extract(trim(product_id, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(price, ' ') AS DECIMAL(38,4)) END AS price_dec
  FROM raw_products
),
labelled_products AS (
  SELECT *, CASE WHEN pid IS NULL THEN 'null_key'
                 WHEN price_dec IS NULL THEN 'bad_price'
                 WHEN price_dec < 0 THEN 'negative_price' END AS rule
  FROM t_products
),
bronze_products AS (
  SELECT pid AS product_id,
         coalesce(trim(array_to_string(list_transform(string_split(product_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' '), 'UNKNOWN') AS product_name,
         coalesce(trim(array_to_string(list_transform(string_split(category, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' '), 'UNKNOWN') AS category,
         CAST(price_dec AS DOUBLE) AS price,
         extracted_at AS last_modified_on,
         batch_id
  FROM labelled_products WHERE rule IS NULL
),
labelled_stores AS (
  SELECT *, CASE WHEN store_id IS NULL THEN 'null_key' END AS rule FROM raw_stores
),
bronze_stores AS (
  SELECT store_id,
         coalesce(trim(array_to_string(list_transform(string_split(store_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' '), 'UNKNOWN') AS store_name,
         coalesce(trim(array_to_string(list_transform(string_split(location, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' '), 'UNKNOWN') AS location,
         extracted_at AS last_modified_on,
         batch_id
  FROM labelled_stores WHERE rule IS NULL
),
t_customers AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(registration_date, ' '), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(trim(registration_date, ' '), '%Y-%m-%d %H:%M:%S') AS DATE) END AS reg_date
  FROM raw_customers
),
labelled_customers AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'null_key'
                 WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL OR phone IS NULL
                      OR city IS NULL OR registration_date IS NULL THEN 'missing_attribute'
                 WHEN reg_date IS NULL THEN 'bad_date' END AS rule
  FROM t_customers
),
valid_customers AS (
  SELECT customer_id,
         trim(array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS first_name,
         trim(array_to_string(list_transform(string_split(last_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS last_name,
         array_to_string(list_transform(string_split(email, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS email,
         array_to_string(list_transform(string_split(phone, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS phone,
         trim(array_to_string(list_transform(string_split(city, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '), ' ') AS city,
         reg_date AS registration_date,
         extracted_at AS last_modified_on,
         batch_id
  FROM labelled_customers WHERE rule IS NULL
),
bronze_customers AS (
  SELECT min(customer_id) AS customer_id, first_name, last_name, email, phone, city, registration_date,
         last_modified_on, batch_id
  FROM valid_customers
  GROUP BY batch_id, last_modified_on, first_name, last_name, email, phone, city, registration_date
),
t_transactions AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_extract(trim(product_id, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_extract(trim(quantity, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS qty,
         CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(transaction_date, ' '), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(trim(transaction_date, ' '), '%Y-%m-%d %H:%M:%S') AS DATE) END AS tdate
  FROM raw_transactions
),
labelled_transactions AS (
  SELECT *, CASE WHEN transaction_id IS NULL THEN 'null_key'
                 WHEN customer_id IS NULL OR store_id IS NULL OR pid IS NULL THEN 'missing_reference'
                 WHEN tdate IS NULL THEN 'bad_date'
                 WHEN qty IS NULL OR qty <= 0 THEN 'bad_quantity'
                 WHEN tdate >= DATE '2026-06-18' THEN 'after_cutoff' END AS rule
  FROM t_transactions
),
valid_transactions AS (
  SELECT transaction_id, customer_id, pid AS product_id, store_id, qty AS quantity,
         tdate AS transaction_date, extracted_at AS last_modified_on, batch_id
  FROM labelled_transactions WHERE rule IS NULL
),
bronze_transactions AS (
  SELECT min(transaction_id) AS transaction_id, customer_id, product_id, store_id, quantity,
         transaction_date, last_modified_on, batch_id
  FROM valid_transactions
  GROUP BY batch_id, last_modified_on, customer_id, product_id, store_id, quantity, transaction_date
),
picks_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, batch_id
             ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM bronze_products) WHERE rn = 1
),
changes_products AS (
  SELECT *, (lag(batch_id) OVER w IS NULL
             OR (lag(product_name) OVER w) IS DISTINCT FROM product_name
             OR (lag(category) OVER w) IS DISTINCT FROM category
             OR (lag(price) OVER w) IS DISTINCT FROM price) AS changed
  FROM picks_products WINDOW w AS (PARTITION BY product_id ORDER BY batch_id)
),
silver_products AS (
  SELECT product_id, product_name, category, price, last_change AS last_modified_on FROM (
    SELECT *, max(CASE WHEN changed THEN last_modified_on END) OVER (PARTITION BY product_id) AS last_change,
           row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC) AS rn
    FROM changes_products) WHERE rn = 1
),
picks_stores AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, batch_id
             ORDER BY store_name DESC NULLS LAST, location DESC NULLS LAST) AS rn
    FROM bronze_stores) WHERE rn = 1
),
changes_stores AS (
  SELECT *, (lag(batch_id) OVER w IS NULL
             OR (lag(store_name) OVER w) IS DISTINCT FROM store_name
             OR (lag(location) OVER w) IS DISTINCT FROM location) AS changed
  FROM picks_stores WINDOW w AS (PARTITION BY store_id ORDER BY batch_id)
),
silver_stores AS (
  SELECT store_id, store_name, location, last_change AS last_modified_on FROM (
    SELECT *, max(CASE WHEN changed THEN last_modified_on END) OVER (PARTITION BY store_id) AS last_change,
           row_number() OVER (PARTITION BY store_id ORDER BY batch_id DESC) AS rn
    FROM changes_stores) WHERE rn = 1
),
picks_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, batch_id
             ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                      phone DESC NULLS LAST, city DESC NULLS LAST, registration_date DESC NULLS LAST) AS rn
    FROM bronze_customers) WHERE rn = 1
),
silver_customers AS (
  SELECT customer_id, first_name, last_name, email, phone, city, registration_date, last_modified_on FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC) AS rn
    FROM picks_customers) WHERE rn = 1
),
silver_transactions AS (
  SELECT * EXCLUDE (first_batch) FROM (
    SELECT *, min(batch_id) OVER (PARTITION BY transaction_id) AS first_batch FROM bronze_transactions)
  WHERE batch_id = first_batch
),
matched_sales AS (
  SELECT t.transaction_id, t.customer_id, t.product_id, t.store_id, t.quantity, t.transaction_date,
         t.batch_id, p.product_name, p.category, p.price, s.store_name, s.location,
         CAST(t.quantity AS DECIMAL(20,0)) * CAST(p.price AS DECIMAL(18,4)) AS amount_dec
  FROM silver_transactions t
  JOIN silver_products p ON t.product_id = p.product_id
  JOIN silver_stores s ON t.store_id = s.store_id
  WHERE t.customer_id IN (SELECT customer_id FROM silver_customers)
)
