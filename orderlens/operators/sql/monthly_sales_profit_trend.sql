WITH m AS (
    SELECT date_trunc('month', order_date)::DATE AS month, sum(net_sales) AS net_sales, sum(profit) AS profit
    FROM clean GROUP BY 1
), spine AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m
)
SELECT last_day(spine.month) AS month_end, CAST(coalesce(m.net_sales, 0) AS DOUBLE) AS net_sales, CAST(coalesce(m.profit, 0) AS DOUBLE) AS profit
FROM spine LEFT JOIN m ON spine.month = m.month
ORDER BY 1
