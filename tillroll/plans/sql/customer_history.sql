SELECT customer_id, first_name, last_name, email, phone, city, registration_date, last_modified_on AS valid_from,
       lead(last_modified_on) OVER (PARTITION BY customer_id ORDER BY batch_id) AS valid_to,
       lead(last_modified_on) OVER (PARTITION BY customer_id ORDER BY batch_id) IS NULL AS is_current
FROM (SELECT *, (lag(batch_id) OVER w IS NULL
                 OR (lag(first_name) OVER w) IS DISTINCT FROM first_name
                 OR (lag(last_name) OVER w) IS DISTINCT FROM last_name
                 OR (lag(email) OVER w) IS DISTINCT FROM email
                 OR (lag(phone) OVER w) IS DISTINCT FROM phone
                 OR (lag(city) OVER w) IS DISTINCT FROM city
                 OR (lag(registration_date) OVER w) IS DISTINCT FROM registration_date) AS changed
      FROM picks_customers WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id))
WHERE changed
