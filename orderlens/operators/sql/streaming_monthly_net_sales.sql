SELECT last_day(CAST(order_date AS DATE)) AS month_end,
       CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales, CAST(count(*) AS BIGINT) AS lines
FROM sales_lines WHERE order_date IS NOT NULL GROUP BY 1
