SELECT * FROM product_inventory
