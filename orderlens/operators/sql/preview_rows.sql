SELECT * FROM filt
ORDER BY order_date, order_id, product_id, customer_id, product_name, category_name, unit_cost,
         unit_price, quantity, discount, gross_sales, net_sales, profit, shipped_date,
         required_date, freight, ship_country, shipper_name, employee_name, delivery_duration,
         is_late, units_in_stock, reorder_level, discontinued, supplier_name, stock_value,
         company_name, country, city NULLS LAST
LIMIT 200
