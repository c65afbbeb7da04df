-- Without ingestion_date, which is the time of the run.
-- needs: silver_orders, silver_customers
SELECT order_id, customer_id, customer_sk, first_name, last_name, email, country, order_date, status, total_amount
FROM silver_orders JOIN silver_customers USING (customer_id)
