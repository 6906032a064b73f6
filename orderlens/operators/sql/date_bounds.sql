SELECT CAST(min(order_date) AS DATE) AS first_date, CAST(max(order_date) AS DATE) AS last_date FROM clean
