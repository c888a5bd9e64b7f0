SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(least(5, 1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                    - count(*) OVER (PARTITION BY recency_days)) / count(*) OVER ())) AS INTEGER) AS r_score,
       CAST(least(5, 1 + floor(5 * (count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                    - count(*) OVER (PARTITION BY frequency)) / count(*) OVER ())) AS INTEGER) AS f_score,
       CAST(least(5, 1 + floor(5 * (count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                    - count(*) OVER (PARTITION BY monetary)) / count(*) OVER ())) AS INTEGER) AS m_score
FROM (SELECT customer_id, CAST(DATE '2026-06-18' - max(transaction_date) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(amount_dec) AS monetary
      FROM matched_sales GROUP BY customer_id)
