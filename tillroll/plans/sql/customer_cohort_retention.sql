SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS month_offset,
       z.cohort_size, count(*) AS active, count(*) / z.cohort_size AS retention
FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM matched_sales) a
JOIN (SELECT customer_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS cohort_month
      FROM matched_sales GROUP BY customer_id) f ON f.customer_id = a.customer_id
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM
        (SELECT customer_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS cohort_month
         FROM matched_sales GROUP BY customer_id) GROUP BY cohort_month) z ON z.cohort_month = f.cohort_month
GROUP BY f.cohort_month, a.month, z.cohort_size
