SELECT DISTINCT shipper_name FROM clean WHERE shipper_name IS NOT NULL
