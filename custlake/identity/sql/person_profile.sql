-- needs: identity_clusters, purchases
SELECT person_id, person_size AS accounts,
       count(DISTINCT customer_id) FILTER (order_date >= DATE '2025-06-30' - 90) AS active_accounts,
       count(order_id) AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spend,
       ((((total_spend * 2000000)::HUGEINT + total_orders) // (2 * greatest(total_orders, 1)))::DECIMAL(22, 0)
           * 0.000001)::DECIMAL(16, 6) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (DATE '2025-06-30' - last_order_date::DATE)::INTEGER AS days_since_last_order,
       CASE WHEN days_since_last_order <= 90 THEN 'Active' WHEN days_since_last_order <= 365 THEN 'Churned'
            ELSE 'Inactive' END AS customer_segment
FROM identity_clusters LEFT JOIN purchases USING (customer_id)
GROUP BY person_id, person_size
