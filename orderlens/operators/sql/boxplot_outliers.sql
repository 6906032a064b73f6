WITH long AS (
SELECT 'unit_cost' AS column_name, CAST(unit_cost AS DOUBLE) AS v FROM wide WHERE unit_cost IS NOT NULL
UNION ALL
SELECT 'unit_price' AS column_name, CAST(unit_price AS DOUBLE) AS v FROM wide WHERE unit_price IS NOT NULL
UNION ALL
SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS v FROM wide WHERE quantity IS NOT NULL
UNION ALL
SELECT 'discount' AS column_name, CAST(discount AS DOUBLE) AS v FROM wide WHERE discount IS NOT NULL
UNION ALL
SELECT 'gross_sales' AS column_name, CAST(gross_sales AS DOUBLE) AS v FROM wide WHERE gross_sales IS NOT NULL
UNION ALL
SELECT 'net_sales' AS column_name, CAST(net_sales AS DOUBLE) AS v FROM wide WHERE net_sales IS NOT NULL
UNION ALL
SELECT 'profit' AS column_name, CAST(profit AS DOUBLE) AS v FROM wide WHERE profit IS NOT NULL
UNION ALL
SELECT 'freight' AS column_name, CAST(freight AS DOUBLE) AS v FROM wide WHERE freight IS NOT NULL
UNION ALL
SELECT 'delivery_duration' AS column_name, CAST(delivery_duration AS DOUBLE) AS v FROM wide WHERE delivery_duration IS NOT NULL
UNION ALL
SELECT 'units_in_stock' AS column_name, CAST(units_in_stock AS DOUBLE) AS v FROM wide WHERE units_in_stock IS NOT NULL
UNION ALL
SELECT 'stock_value' AS column_name, CAST(stock_value AS DOUBLE) AS v FROM wide WHERE stock_value IS NOT NULL
), q AS (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM long GROUP BY column_name
), f AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q
)
SELECT column_name, v AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM f JOIN long USING (column_name) WHERE v < lf OR v > uf GROUP BY column_name, v
