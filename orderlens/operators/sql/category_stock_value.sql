WITH inv AS (
    SELECT category_name, product_name,
           first(units_in_stock ORDER BY product_id) FILTER (WHERE units_in_stock IS NOT NULL) AS units_in_stock,
           first(reorder_level ORDER BY product_id) FILTER (WHERE reorder_level IS NOT NULL) AS reorder_level,
           first(unit_cost ORDER BY product_id) FILTER (WHERE unit_cost IS NOT NULL) AS unit_cost
    FROM clean WHERE category_name IS NOT NULL AND product_name IS NOT NULL
    GROUP BY category_name, product_name
), status AS (
    SELECT category_name, product_name, units_in_stock, reorder_level, unit_cost,
           CAST(units_in_stock * unit_cost AS DECIMAL(38,8)) AS stock_value,
           CASE WHEN units_in_stock < reorder_level THEN 'Critical' ELSE 'Healthy' END AS stock_status
    FROM inv
)
SELECT category_name, CAST(coalesce(sum(stock_value), 0) AS DOUBLE) AS stock_value
FROM status GROUP BY category_name ORDER BY stock_value DESC, category_name LIMIT 10
