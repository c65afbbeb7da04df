-- needs: purchases
SELECT snapshot_date, customer_id, count(*) AS total_orders, sum(total_amount)::DECIMAL(22, 2) AS total_spend,
       max(order_date) AS last_order_date, (snapshot_date - last_order_date::DATE)::INTEGER AS days_since_last_order,
       CASE WHEN days_since_last_order <= 90 THEN 'Active' WHEN days_since_last_order <= 365 THEN 'Churned'
            ELSE 'Inactive' END AS customer_segment
FROM (SELECT last_day(d) AS snapshot_date
      FROM generate_series(DATE '2024-06-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(d))
JOIN purchases ON order_date <= snapshot_date::TIMESTAMP
GROUP BY snapshot_date, customer_id
