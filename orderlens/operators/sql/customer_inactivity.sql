WITH value AS (
    SELECT customer_id,
           CAST(greatest(floor((epoch_us((SELECT max(order_date) FROM clean WHERE customer_id IS NOT NULL) + INTERVAL 1 DAY)
                  - epoch_us(max(order_date))) / 86400000000), 0) AS BIGINT) AS recency,
           greatest(CAST(coalesce(sum(net_sales), 0) AS DOUBLE), 0.0) AS monetary
    FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
), days AS (
    SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM clean WHERE customer_id IS NOT NULL
), gaps AS (
    SELECT customer_id, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM days
), usual AS (
    SELECT customer_id, count(*) AS order_days, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS usual_gap_days
    FROM gaps GROUP BY customer_id
)
SELECT v.customer_id, v.recency, v.monetary, u.order_days, u.usual_gap_days, v.recency / u.usual_gap_days AS inactivity
FROM value v JOIN usual u ON v.customer_id = u.customer_id
