-- needs: countable_orders, silver_customers, prior_silver_customers
SELECT *, customer_id IN (SELECT customer_id FROM silver_customers) AS released
FROM countable_orders ANTI JOIN prior_silver_customers USING (customer_id)
