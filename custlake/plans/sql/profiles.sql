-- The profiles of the silver tables and of the unique ones. The mean is rounded half up in whole millionths.
-- needs: silver_orders, silver_customers, unique_orders, unique_customers
SELECT basis, customer_id, customer_sk, first_name || ' ' || last_name AS full_name,
       email, phone, city, state, zip_code, country, source_system,
       count(order_id) AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spend,
       ((((total_spend * 2000000)::HUGEINT + total_orders) // (2 * greatest(total_orders, 1)))::DECIMAL(22, 0)
           * 0.000001)::DECIMAL(16, 6) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (DATE '2025-06-30' - last_order_date::DATE)::INTEGER AS days_since_last_order,
       CASE WHEN days_since_last_order <= 90 THEN 'Active' WHEN days_since_last_order <= 365 THEN 'Churned'
            ELSE 'Inactive' END AS customer_segment
FROM (
    SELECT 'silver' AS basis, * FROM silver_customers LEFT JOIN silver_orders USING (customer_id)
    UNION ALL BY NAME
    SELECT 'unique' AS basis, * FROM unique_customers LEFT JOIN unique_orders USING (customer_id)
)
GROUP BY basis, customer_id, customer_sk, first_name, last_name, email, phone, city, state, zip_code, country,
         source_system
