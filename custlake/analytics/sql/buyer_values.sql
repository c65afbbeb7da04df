-- needs: purchases
SELECT customer_id, (DATE '2025-06-30' - max(order_date)::DATE)::INTEGER AS recency_days, count(*) AS frequency,
       sum(total_amount)::DECIMAL(22, 2) AS monetary
FROM purchases
GROUP BY customer_id
