-- needs: countable_orders
SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM countable_orders
