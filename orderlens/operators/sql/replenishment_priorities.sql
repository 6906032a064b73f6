WITH sold AS (
    SELECT d.product_id, sum(d.quantity) AS units
    FROM order_details d JOIN order_headers o ON d.order_id = o.order_id
    WHERE o.order_date > (SELECT max(order_date) FROM order_headers) - INTERVAL 90 DAY
    GROUP BY d.product_id
), low AS (
    SELECT p.product_id, p.product_name, p.units_in_stock, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
           CAST(greatest(p.reorder_level - p.units_in_stock - coalesce(p.units_on_order, 0), 0) AS BIGINT) AS units_to_order
    FROM products p LEFT JOIN sold s ON p.product_id = s.product_id
    WHERE NOT p.discontinued AND p.units_in_stock < p.reorder_level
), covered AS (
    SELECT *, CASE WHEN units_sold > 0 THEN 90.0::DOUBLE * units_in_stock / units_sold END AS days_of_cover FROM low
)
SELECT product_id, product_name, units_in_stock, units_sold, days_of_cover, units_to_order,
       CAST(row_number() OVER (ORDER BY days_of_cover NULLS LAST, units_sold DESC, product_id) AS INTEGER) AS priority
FROM covered
