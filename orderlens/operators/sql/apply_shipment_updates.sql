WITH u AS (SELECT DISTINCT * FROM shipment_updates),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_seq) AS rk FROM u),
latest AS (
    SELECT order_id,
           first(shipped_date ORDER BY rk DESC) FILTER (WHERE shipped_date IS NOT NULL) AS shipped_date,
           first(ship_via ORDER BY rk DESC) FILTER (WHERE ship_via IS NOT NULL) AS ship_via,
           first(freight ORDER BY rk DESC) FILTER (WHERE freight IS NOT NULL) AS freight,
           coalesce(max(rk) FILTER (WHERE change_kind = 'shipment_cancelled')
                    > coalesce(max(rk) FILTER (WHERE shipped_date IS NOT NULL), 0), false) AS cancelled,
           max(changed_at) AS last_changed_at,
           CAST(count(DISTINCT change_seq) AS BIGINT) AS updates
    FROM k GROUP BY order_id
), merged AS (
    SELECT o.order_id, o.customer_id, o.employee_id, o.order_date, o.required_date,
           CASE WHEN l.cancelled THEN NULL ELSE coalesce(l.shipped_date, o.shipped_date) END AS shipped_date,
           coalesce(l.ship_via, o.ship_via) AS ship_via,
           coalesce(l.freight, o.freight) AS freight,
           o.ship_city, o.ship_country
    FROM order_headers o LEFT JOIN latest l ON o.order_id = l.order_id
)
SELECT * FROM merged
