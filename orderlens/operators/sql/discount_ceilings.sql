WITH listed AS (
    SELECT product_id, product_name, unit_price AS price,
           CASE WHEN unit_price > 0 AND unit_cost IS NOT NULL THEN greatest(unit_price - unit_cost, 0) END AS margin
    FROM products
), above AS (
    SELECT l.product_id, count(*) AS n,
           sum(CAST(l.gross_sales AS DOUBLE) * (CAST(l.discount AS DOUBLE) - CAST(p.margin AS DOUBLE) / CAST(p.price AS DOUBLE))) AS excess
    FROM sales_lines l JOIN listed p ON l.product_id = p.product_id
    WHERE l.discount * p.price > p.margin
    GROUP BY l.product_id
)
SELECT p.product_id, p.product_name, CAST(p.margin AS DOUBLE) / CAST(p.price AS DOUBLE) AS discount_ceiling,
       CAST(coalesce(a.n, 0) AS BIGINT) AS lines_above, coalesce(a.excess, 0.0::DOUBLE) AS excess_discount
FROM listed p LEFT JOIN above a ON p.product_id = a.product_id
