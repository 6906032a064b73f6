SELECT order_id, shipper_name, ship_country,
       median(CAST(delivery_duration AS DOUBLE)) AS delivery_duration,
       first(freight ORDER BY freight) FILTER (WHERE freight IS NOT NULL) AS freight
FROM wide WHERE delivery_duration IS NOT NULL AND is_late = 1 AND shipper_name IS NOT NULL
  AND ship_country IS NOT NULL
GROUP BY order_id, shipper_name, ship_country
