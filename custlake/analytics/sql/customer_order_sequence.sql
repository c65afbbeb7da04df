-- needs: purchases
SELECT *, row_number() OVER in_order AS order_no,
       (order_date::DATE - lag(order_date::DATE) OVER in_order)::INTEGER AS days_since_previous,
       (sum(total_amount) OVER in_order)::DECIMAL(22, 2) AS running_spend,
       (running_spend - coalesce(sum(total_amount) OVER expired, 0))::DECIMAL(22, 2) AS spend_90_days
FROM purchases
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date, order_id, total_amount),
       expired AS (PARTITION BY customer_id ORDER BY order_date::DATE
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 91 DAYS PRECEDING)
