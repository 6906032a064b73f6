SELECT shipper_name, avg(is_late) AS late_rate, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM wide WHERE shipper_name IS NOT NULL AND is_late IS NOT NULL GROUP BY shipper_name
