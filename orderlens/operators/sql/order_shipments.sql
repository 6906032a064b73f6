SELECT order_id, shipper_name, median(CAST(delivery_duration AS DOUBLE)) AS delivery_duration,
       first(freight ORDER BY freight) FILTER (WHERE freight IS NOT NULL) AS freight,
       max(is_late) AS is_late
FROM wide WHERE delivery_duration IS NOT NULL AND shipper_name IS NOT NULL
GROUP BY order_id, shipper_name
