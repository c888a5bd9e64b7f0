SELECT b.batch_id, b.store_id, count(*) AS late_rows, CAST(max(e.prev_day - b.transaction_date) AS INTEGER) AS max_days_late
FROM bronze_transactions b
JOIN (SELECT batch_id + 1 AS batch_id, CAST(timezone('UTC', min(extracted_at)) AS DATE) AS prev_day
      FROM raw_transactions GROUP BY batch_id) e ON e.batch_id = b.batch_id
WHERE b.transaction_date < e.prev_day
GROUP BY b.batch_id, b.store_id
