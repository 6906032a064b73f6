SELECT 'order_id' AS column_name, CAST(count(order_id) AS BIGINT) AS count, avg(CAST(order_id AS DOUBLE)) AS mean, stddev_samp(CAST(order_id AS DOUBLE)) AS std,
       min(CAST(order_id AS DOUBLE)) AS min, quantile_cont(CAST(order_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(order_id AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(order_id AS DOUBLE), 0.75) AS q75, max(CAST(order_id AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'product_id' AS column_name, CAST(count(product_id) AS BIGINT) AS count, avg(CAST(product_id AS DOUBLE)) AS mean, stddev_samp(CAST(product_id AS DOUBLE)) AS std,
       min(CAST(product_id AS DOUBLE)) AS min, quantile_cont(CAST(product_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(product_id AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(product_id AS DOUBLE), 0.75) AS q75, max(CAST(product_id AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'unit_cost' AS column_name, CAST(count(unit_cost) AS BIGINT) AS count, avg(CAST(unit_cost AS DOUBLE)) AS mean, stddev_samp(CAST(unit_cost AS DOUBLE)) AS std,
       min(CAST(unit_cost AS DOUBLE)) AS min, quantile_cont(CAST(unit_cost AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(unit_cost AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(unit_cost AS DOUBLE), 0.75) AS q75, max(CAST(unit_cost AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'unit_price' AS column_name, CAST(count(unit_price) AS BIGINT) AS count, avg(CAST(unit_price AS DOUBLE)) AS mean, stddev_samp(CAST(unit_price AS DOUBLE)) AS std,
       min(CAST(unit_price AS DOUBLE)) AS min, quantile_cont(CAST(unit_price AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(unit_price AS DOUBLE), 0.75) AS q75, max(CAST(unit_price AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'quantity' AS column_name, CAST(count(quantity) AS BIGINT) AS count, avg(CAST(quantity AS DOUBLE)) AS mean, stddev_samp(CAST(quantity AS DOUBLE)) AS std,
       min(CAST(quantity AS DOUBLE)) AS min, quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q75, max(CAST(quantity AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'discount' AS column_name, CAST(count(discount) AS BIGINT) AS count, avg(CAST(discount AS DOUBLE)) AS mean, stddev_samp(CAST(discount AS DOUBLE)) AS std,
       min(CAST(discount AS DOUBLE)) AS min, quantile_cont(CAST(discount AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(discount AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(discount AS DOUBLE), 0.75) AS q75, max(CAST(discount AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'gross_sales' AS column_name, CAST(count(gross_sales) AS BIGINT) AS count, avg(CAST(gross_sales AS DOUBLE)) AS mean, stddev_samp(CAST(gross_sales AS DOUBLE)) AS std,
       min(CAST(gross_sales AS DOUBLE)) AS min, quantile_cont(CAST(gross_sales AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(gross_sales AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(gross_sales AS DOUBLE), 0.75) AS q75, max(CAST(gross_sales AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'net_sales' AS column_name, CAST(count(net_sales) AS BIGINT) AS count, avg(CAST(net_sales AS DOUBLE)) AS mean, stddev_samp(CAST(net_sales AS DOUBLE)) AS std,
       min(CAST(net_sales AS DOUBLE)) AS min, quantile_cont(CAST(net_sales AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(net_sales AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(net_sales AS DOUBLE), 0.75) AS q75, max(CAST(net_sales AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'profit' AS column_name, CAST(count(profit) AS BIGINT) AS count, avg(CAST(profit AS DOUBLE)) AS mean, stddev_samp(CAST(profit AS DOUBLE)) AS std,
       min(CAST(profit AS DOUBLE)) AS min, quantile_cont(CAST(profit AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(profit AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(profit AS DOUBLE), 0.75) AS q75, max(CAST(profit AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'freight' AS column_name, CAST(count(freight) AS BIGINT) AS count, avg(CAST(freight AS DOUBLE)) AS mean, stddev_samp(CAST(freight AS DOUBLE)) AS std,
       min(CAST(freight AS DOUBLE)) AS min, quantile_cont(CAST(freight AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(freight AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(freight AS DOUBLE), 0.75) AS q75, max(CAST(freight AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'delivery_duration' AS column_name, CAST(count(delivery_duration) AS BIGINT) AS count, avg(CAST(delivery_duration AS DOUBLE)) AS mean, stddev_samp(CAST(delivery_duration AS DOUBLE)) AS std,
       min(CAST(delivery_duration AS DOUBLE)) AS min, quantile_cont(CAST(delivery_duration AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(delivery_duration AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(delivery_duration AS DOUBLE), 0.75) AS q75, max(CAST(delivery_duration AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'is_late' AS column_name, CAST(count(is_late) AS BIGINT) AS count, avg(CAST(is_late AS DOUBLE)) AS mean, stddev_samp(CAST(is_late AS DOUBLE)) AS std,
       min(CAST(is_late AS DOUBLE)) AS min, quantile_cont(CAST(is_late AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(is_late AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(is_late AS DOUBLE), 0.75) AS q75, max(CAST(is_late AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'units_in_stock' AS column_name, CAST(count(units_in_stock) AS BIGINT) AS count, avg(CAST(units_in_stock AS DOUBLE)) AS mean, stddev_samp(CAST(units_in_stock AS DOUBLE)) AS std,
       min(CAST(units_in_stock AS DOUBLE)) AS min, quantile_cont(CAST(units_in_stock AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(units_in_stock AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(units_in_stock AS DOUBLE), 0.75) AS q75, max(CAST(units_in_stock AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'reorder_level' AS column_name, CAST(count(reorder_level) AS BIGINT) AS count, avg(CAST(reorder_level AS DOUBLE)) AS mean, stddev_samp(CAST(reorder_level AS DOUBLE)) AS std,
       min(CAST(reorder_level AS DOUBLE)) AS min, quantile_cont(CAST(reorder_level AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(reorder_level AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(reorder_level AS DOUBLE), 0.75) AS q75, max(CAST(reorder_level AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'stock_value' AS column_name, CAST(count(stock_value) AS BIGINT) AS count, avg(CAST(stock_value AS DOUBLE)) AS mean, stddev_samp(CAST(stock_value AS DOUBLE)) AS std,
       min(CAST(stock_value AS DOUBLE)) AS min, quantile_cont(CAST(stock_value AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(stock_value AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(stock_value AS DOUBLE), 0.75) AS q75, max(CAST(stock_value AS DOUBLE)) AS max FROM wide
UNION ALL
SELECT 'order_date' AS column_name, CAST(count(order_date) AS BIGINT) AS count, avg(epoch_us(order_date) / 1e6) AS mean, CAST(NULL AS DOUBLE) AS std,
       min(epoch_us(order_date) / 1e6) AS min, quantile_cont(epoch_us(order_date) / 1e6, 0.25) AS q25, quantile_cont(epoch_us(order_date) / 1e6, 0.5) AS median,
       quantile_cont(epoch_us(order_date) / 1e6, 0.75) AS q75, max(epoch_us(order_date) / 1e6) AS max FROM wide
UNION ALL
SELECT 'shipped_date' AS column_name, CAST(count(shipped_date) AS BIGINT) AS count, avg(epoch_us(shipped_date) / 1e6) AS mean, CAST(NULL AS DOUBLE) AS std,
       min(epoch_us(shipped_date) / 1e6) AS min, quantile_cont(epoch_us(shipped_date) / 1e6, 0.25) AS q25, quantile_cont(epoch_us(shipped_date) / 1e6, 0.5) AS median,
       quantile_cont(epoch_us(shipped_date) / 1e6, 0.75) AS q75, max(epoch_us(shipped_date) / 1e6) AS max FROM wide
UNION ALL
SELECT 'required_date' AS column_name, CAST(count(required_date) AS BIGINT) AS count, avg(epoch_us(required_date) / 1e6) AS mean, CAST(NULL AS DOUBLE) AS std,
       min(epoch_us(required_date) / 1e6) AS min, quantile_cont(epoch_us(required_date) / 1e6, 0.25) AS q25, quantile_cont(epoch_us(required_date) / 1e6, 0.5) AS median,
       quantile_cont(epoch_us(required_date) / 1e6, 0.75) AS q75, max(epoch_us(required_date) / 1e6) AS max FROM wide
