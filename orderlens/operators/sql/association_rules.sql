WITH items AS (
    SELECT order_id, product_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
    FROM clean GROUP BY order_id, product_name
), freq AS (
    SELECT product_name, CAST(count(*) AS BIGINT) AS orders FROM items WHERE quantity > 0
    GROUP BY product_name ORDER BY orders DESC, product_name LIMIT 120
), bask AS (
    SELECT order_id,
           coalesce(list_sort(list(DISTINCT product_name) FILTER (
               WHERE quantity > 0 AND product_name IN (SELECT product_name FROM freq))), []) AS items
    FROM items GROUP BY order_id
), n AS (SELECT count(*) AS nb FROM bask),
singles AS (
    SELECT [i] AS items, CAST(count(*) AS BIGINT) AS freq FROM bask, unnest(items) AS t(i) GROUP BY i
), pairs AS (
    SELECT [a, b] AS items, CAST(count(*) AS BIGINT) AS freq
    FROM (SELECT order_id, unnest(items) AS a FROM bask) x
    JOIN (SELECT order_id, unnest(items) AS b FROM bask) y USING (order_id)
    WHERE a < b GROUP BY a, b
), sets AS (
    SELECT items, freq, CAST(nb AS BIGINT) AS n_baskets, freq / nb AS support
    FROM (SELECT * FROM singles UNION ALL SELECT * FROM pairs), n
    WHERE freq / nb >= 0.01
), rules AS (
    SELECT [s.items[1]] AS antecedents, [s.items[2]] AS consequents, s.freq, s.n_baskets,
           a.freq AS na, c.freq AS nc
    FROM sets s JOIN sets a ON a.items = [s.items[1]] JOIN sets c ON c.items = [s.items[2]]
    WHERE len(s.items) = 2
    UNION ALL
    SELECT [s.items[2]], [s.items[1]], s.freq, s.n_baskets, c.freq, a.freq
    FROM sets s JOIN sets a ON a.items = [s.items[1]] JOIN sets c ON c.items = [s.items[2]]
    WHERE len(s.items) = 2
), scored AS (
    SELECT antecedents, consequents, CAST(freq AS DOUBLE) / n_baskets AS support,
           CAST(freq AS DOUBLE) / na AS confidence,
           CAST(freq AS DOUBLE) * n_baskets / (CAST(na AS DOUBLE) * CAST(nc AS DOUBLE)) AS lift
    FROM rules
)
SELECT * FROM scored WHERE lift >= 1.0
