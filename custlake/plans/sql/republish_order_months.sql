-- needs: silver_orders, prior_silver_orders
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_ids, sum(total_amount)::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT * FROM prior_silver_orders WHERE order_date < TIMESTAMP '2025-05-01'
    UNION ALL SELECT * FROM silver_orders WHERE order_date >= TIMESTAMP '2025-05-01'
)
GROUP BY order_month
