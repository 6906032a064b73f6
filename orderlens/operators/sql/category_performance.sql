SELECT category_name, CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales,
       CAST(coalesce(sum(profit), 0) AS DOUBLE) AS profit
FROM filt WHERE category_name IS NOT NULL
GROUP BY category_name
ORDER BY net_sales DESC, category_name
LIMIT 10
