WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS with_product
    FROM raw_order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       baskets / a.with_product AS confidence_a, baskets / b.with_product AS confidence_b,
       baskets * (SELECT count(DISTINCT order_id) FROM members) / (a.with_product * b.with_product) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.with_product, b.with_product
HAVING baskets >= 3
