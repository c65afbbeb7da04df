-- needs: purchases
SELECT *, lag(order_id) OVER alike AS previous_order_id,
       ((epoch_us(order_date) - epoch_us(lag(order_date) OVER alike)) // 1000000)::INTEGER AS seconds_apart
FROM purchases
WINDOW alike AS (PARTITION BY customer_id, total_amount ORDER BY order_date, order_id)
QUALIFY previous_order_id <> order_id AND order_date <= lag(order_date) OVER alike + INTERVAL 600 SECONDS
