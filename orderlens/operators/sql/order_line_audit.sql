WITH marked AS (
    SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount,
           CAST(d.unit_price * d.quantity * (1 - d.discount) AS DECIMAL(38,8)) AS net,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN c.category_id IS NULL THEN 'unknown_category'
                WHEN o.order_date IS NULL THEN 'no_order_date'
                WHEN s.shipper_id IS NULL THEN 'unknown_shipper'
                ELSE 'reported' END AS outcome,
           row_number() OVER (PARTITION BY d.order_id, d.product_id, d.unit_price, d.quantity, d.discount) AS copy
    FROM order_details d
    LEFT JOIN order_headers o ON d.order_id = o.order_id
    LEFT JOIN products p ON d.product_id = p.product_id
    LEFT JOIN categories c ON p.category_id = c.category_id
    LEFT JOIN shippers s ON o.ship_via = s.shipper_id
)
SELECT t.outcome, count(m.outcome) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(net), 0) AS DOUBLE) AS net_sales,
       count(*) FILTER (WHERE copy > 1) AS repeated_lines,
       CAST(coalesce(sum(net) FILTER (WHERE copy > 1), 0) AS DOUBLE) AS repeated_net_sales
FROM (SELECT unnest(['unknown_order', 'unknown_product', 'unknown_category', 'no_order_date',
                     'unknown_shipper', 'reported']) AS outcome) t
LEFT JOIN marked m ON m.outcome = t.outcome
GROUP BY t.outcome
