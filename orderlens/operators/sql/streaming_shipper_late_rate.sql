SELECT s.company_name AS shipper_name, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(*) FILTER (WHERE o.shipped_date > o.required_date) AS BIGINT) AS late,
       100.0 * count(*) FILTER (WHERE o.shipped_date > o.required_date) / count(*) AS late_pct
FROM order_headers o JOIN shippers s ON o.ship_via = s.shipper_id
WHERE o.shipped_date IS NOT NULL GROUP BY s.company_name
