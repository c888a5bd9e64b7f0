SELECT product_id, count(*) AS versions,
       count(*) FILTER (WHERE prev_from IS NOT NULL AND prev_price IS DISTINCT FROM price) AS price_changes,
       arg_min(price, batch_id) AS first_price, arg_max(price, batch_id) AS current_price,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT product_id, price, batch_id,
             lag(price) OVER (PARTITION BY product_id ORDER BY batch_id) AS prev_price,
             lag(batch_id) OVER (PARTITION BY product_id ORDER BY batch_id) AS prev_from
      FROM changes_products WHERE changed)
GROUP BY product_id
