SELECT * FROM order_logistics
