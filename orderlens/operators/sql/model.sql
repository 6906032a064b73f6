-- Reporting model in plain SQL: the four views, the wide order-line table,
-- the date-cleaned lines, the dashboard's default filter and its example
-- half-year filter. Other reference queries start from these names.
sales_lines AS (
    SELECT o.order_id, o.customer_id, o.order_date, p.product_id, p.product_name,
           c.category_name, p.unit_cost, d.unit_price, d.quantity, d.discount,
           CAST(d.unit_price * d.quantity AS DECIMAL(38,8)) AS gross_sales,
           CAST(d.unit_price * d.quantity * (1 - d.discount) AS DECIMAL(38,8)) AS net_sales,
           CAST(d.unit_price * d.quantity * (1 - d.discount) - d.quantity * p.unit_cost
                AS DECIMAL(38,8)) AS profit
    FROM order_headers o
    JOIN order_details d ON o.order_id = d.order_id
    JOIN products p ON d.product_id = p.product_id
    JOIN categories c ON p.category_id = c.category_id
),
order_logistics AS (
    SELECT o.order_id, o.customer_id, o.shipped_date, o.required_date, o.freight,
           o.ship_country, s.company_name AS shipper_name,
           e.first_name || ' ' || e.last_name AS employee_name,
           CAST(date_diff('day', CAST(o.order_date AS DATE), CAST(o.shipped_date AS DATE))
                AS INTEGER) AS delivery_duration,
           CASE WHEN o.shipped_date > o.required_date THEN 1 ELSE 0 END AS is_late
    FROM order_headers o
    LEFT JOIN shippers s ON o.ship_via = s.shipper_id
    LEFT JOIN employees e ON o.employee_id = e.employee_id
),
product_inventory AS (
    SELECT p.product_id, p.product_name, p.units_in_stock, p.reorder_level, p.discontinued,
           c.category_name, s.company_name AS supplier_name,
           CAST(p.units_in_stock * p.unit_cost AS DECIMAL(38,8)) AS stock_value
    FROM products p
    JOIN categories c ON p.category_id = c.category_id
    JOIN suppliers s ON p.supplier_id = s.supplier_id
),
customer_dim AS (
    SELECT customer_id, company_name, country, city FROM customers
),
wide AS (
    SELECT s.order_id, s.customer_id, s.order_date, s.product_id, s.product_name,
           s.category_name, s.unit_cost, s.unit_price, s.quantity, s.discount,
           s.gross_sales, s.net_sales, s.profit,
           l.shipped_date, l.required_date, l.freight, l.ship_country, l.shipper_name,
           l.employee_name, l.delivery_duration, l.is_late,
           i.units_in_stock, i.reorder_level, i.discontinued, i.supplier_name, i.stock_value,
           c.company_name, c.country, c.city
    FROM sales_lines s
    LEFT JOIN order_logistics l ON s.order_id = l.order_id
    LEFT JOIN product_inventory i ON s.product_id = i.product_id
    LEFT JOIN customer_dim c ON s.customer_id = c.customer_id
),
clean AS (
    SELECT * FROM wide WHERE order_date IS NOT NULL
),
filt AS (
    SELECT * FROM clean WHERE category_name IS NOT NULL AND shipper_name IS NOT NULL
),
win AS (
    SELECT * FROM clean
    WHERE CAST(order_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
      AND category_name IN ('Drinks', 'Table Sauces', 'Fish & Shellfish')
      AND shipper_name IS NOT NULL
)
