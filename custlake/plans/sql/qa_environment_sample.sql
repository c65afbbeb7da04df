SELECT customer_id, count(*) AS customer_rows,
       (SELECT count(*) FROM raw_orders o WHERE o.customer_id = c.customer_id) AS order_rows,
       (SELECT count(*)
        FROM raw_order_lines JOIN (SELECT DISTINCT order_id, customer_id FROM raw_orders) o USING (order_id)
        WHERE o.customer_id = c.customer_id) AS line_rows
FROM raw_customers c
WHERE md5(customer_id::VARCHAR) LIKE '0%'
GROUP BY customer_id
