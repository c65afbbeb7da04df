-- A full rebuild from the current customers and the merged orders. Without ingestion_date, the time of the run.
-- needs: silver_customers, merge_order_updates
SELECT customer_id, customer_sk, first_name || ' ' || last_name AS full_name,
       email, phone, city, state, zip_code, country, source_system,
       count(order_id) AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spend,
       ((((total_spend * 2000000)::HUGEINT + total_orders) // (2 * greatest(total_orders, 1)))::DECIMAL(22, 0)
           * 0.000001)::DECIMAL(16, 6) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (DATE '2025-07-31' - last_order_date::DATE)::INTEGER AS days_since_last_order,
       CASE WHEN days_since_last_order <= 90 THEN 'Active' WHEN days_since_last_order <= 365 THEN 'Churned'
            ELSE 'Inactive' END AS customer_segment
FROM silver_customers
LEFT JOIN (
    SELECT o.* FROM merge_order_updates o JOIN silver_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND total_amount > 0 AND order_date <= TIMESTAMP '2025-07-31'
) USING (customer_id)
GROUP BY customer_id, customer_sk, first_name, last_name, email, phone, city, state, zip_code, country, source_system
