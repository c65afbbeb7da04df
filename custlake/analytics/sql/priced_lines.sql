SELECT order_id, category_id, quantity, quantity * unit_price::DECIMAL(22, 2) AS amount
FROM (SELECT DISTINCT * FROM raw_order_lines) JOIN raw_products USING (product_id)
WHERE quantity > 0 AND unit_price > 0 AND category_id IS NOT NULL
