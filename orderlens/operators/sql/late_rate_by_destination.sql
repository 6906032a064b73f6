WITH ships AS (
    SELECT order_id, ship_country, max(is_late) AS l
    FROM wide WHERE delivery_duration IS NOT NULL AND ship_country IS NOT NULL
    GROUP BY order_id, ship_country
)
SELECT ship_country, CAST(count(*) AS BIGINT) AS shipments, CAST(sum(l) AS BIGINT) AS late_shipments,
       round_even(100.0 * avg(l) * 100, 0) / 100 AS late_pct
FROM ships GROUP BY ship_country
