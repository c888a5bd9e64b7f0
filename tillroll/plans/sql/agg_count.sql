SELECT city, count(email) AS customers FROM silver_customers GROUP BY city
