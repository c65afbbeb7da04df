-- needs: countable_orders, silver_customers
SELECT o.* FROM countable_orders o JOIN silver_customers USING (customer_id)
