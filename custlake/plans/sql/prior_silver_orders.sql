-- needs: countable_orders, prior_silver_customers
SELECT o.*
FROM countable_orders o JOIN prior_silver_customers USING (customer_id)
WHERE order_date <= TIMESTAMP '2025-05-31'
