SELECT product_name, CAST(coalesce(sum(profit), 0) AS DOUBLE) AS profit,
       CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM filt WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY profit DESC, product_name LIMIT 10
