WITH p AS (SELECT category_name, CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales,
       CAST(coalesce(sum(profit), 0) AS DOUBLE) AS profit
FROM wide WHERE category_name IS NOT NULL
GROUP BY category_name
ORDER BY net_sales DESC, category_name
LIMIT 10)
SELECT category_name, 'net_sales' AS metric, net_sales AS value FROM p
UNION ALL
SELECT category_name, 'profit' AS metric, profit AS value FROM p
