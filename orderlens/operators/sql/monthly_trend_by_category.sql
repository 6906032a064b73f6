WITH m AS (
    SELECT category_name, date_trunc('month', order_date)::DATE AS month, sum(net_sales) AS net_sales
    FROM filt GROUP BY 1, 2
), spine AS (
    SELECT category_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM m GROUP BY category_name
)
SELECT spine.category_name, last_day(spine.month) AS month_end, CAST(coalesce(m.net_sales, 0) AS DOUBLE) AS net_sales
FROM spine LEFT JOIN m ON spine.month = m.month AND spine.category_name = m.category_name
