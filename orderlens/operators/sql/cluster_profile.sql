WITH rfm AS (
    SELECT customer_id,
           CAST(greatest(floor((epoch_us((SELECT max(order_date) FROM clean WHERE customer_id IS NOT NULL) + INTERVAL 1 DAY)
                  - epoch_us(max(order_date))) / 86400000000), 0) AS BIGINT) AS recency,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           greatest(CAST(coalesce(sum(net_sales), 0) AS DOUBLE), 0.0) AS monetary
    FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
), logs AS (
    SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m FROM rfm
), st AS (
    SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf,
           avg(m) AS mm, stddev_pop(m) AS sm FROM logs
), feats AS (
    SELECT customer_id,
           CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0.0 END AS recency_z,
           CASE WHEN sf > 0 THEN (f - mf) / sf ELSE 0.0 END AS frequency_z,
           CASE WHEN sm > 0 THEN (m - mm) / sm ELSE 0.0 END AS monetary_z
    FROM logs, st
), dist AS (
    SELECT customer_id,
           [pow(recency_z + 1.0, 2) + pow(frequency_z - 1.0, 2) + pow(monetary_z - 1.0, 2),
            pow(recency_z - 1.0, 2) + pow(frequency_z + 1.0, 2) + pow(monetary_z + 1.0, 2),
            pow(recency_z + 0.5, 2) + pow(frequency_z + 0.5, 2) + pow(monetary_z + 0.5, 2),
            pow(recency_z - 1.0, 2) + pow(frequency_z - 0.5, 2) + pow(monetary_z - 0.5, 2)] AS d
    FROM feats
), assigned AS (
    SELECT customer_id, CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster,
           sqrt(list_min(d)) AS distance
    FROM dist
), profile AS (
    SELECT a.cluster, round_even(avg(CAST(rfm.recency AS DOUBLE)) * 10, 0) / 10 AS recency,
           round_even(avg(CAST(rfm.frequency AS DOUBLE)) * 10, 0) / 10 AS frequency,
           round_even(avg(rfm.monetary) * 10, 0) / 10 AS monetary,
           CAST(count(*) AS BIGINT) AS customers
    FROM assigned a JOIN rfm USING (customer_id) GROUP BY a.cluster
), ranked AS (
    SELECT cluster, row_number() OVER (ORDER BY monetary DESC, cluster) AS rnk FROM profile
), names AS (
    SELECT cluster, CASE rnk WHEN 1 THEN 'Champions' WHEN 2 THEN 'At Risk'
                             WHEN 3 THEN 'Potential Loyalists' WHEN 4 THEN 'Lost Customers'
                             ELSE 'Segment ' || rnk END AS segment
    FROM ranked
)
SELECT * FROM profile
