SELECT category,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2025-10-01' THEN amount_dec END), 0) AS DOUBLE) AS m2025_10,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2025-11-01' THEN amount_dec END), 0) AS DOUBLE) AS m2025_11,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2025-12-01' THEN amount_dec END), 0) AS DOUBLE) AS m2025_12,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2026-01-01' THEN amount_dec END), 0) AS DOUBLE) AS m2026_01,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2026-02-01' THEN amount_dec END), 0) AS DOUBLE) AS m2026_02,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2026-03-01' THEN amount_dec END), 0) AS DOUBLE) AS m2026_03,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2026-04-01' THEN amount_dec END), 0) AS DOUBLE) AS m2026_04,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2026-05-01' THEN amount_dec END), 0) AS DOUBLE) AS m2026_05,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) = DATE '2026-06-01' THEN amount_dec END), 0) AS DOUBLE) AS m2026_06,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', transaction_date) NOT IN (DATE '2025-10-01', DATE '2025-11-01', DATE '2025-12-01', DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01', DATE '2026-04-01', DATE '2026-05-01', DATE '2026-06-01') THEN amount_dec END), 0) AS DOUBLE) AS other_months
FROM matched_sales GROUP BY category
