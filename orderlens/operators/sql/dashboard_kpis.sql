SELECT CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales,
       CAST(coalesce(sum(profit), 0) AS DOUBLE) AS profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       100.0 * avg(is_late) AS late_pct
FROM filt
