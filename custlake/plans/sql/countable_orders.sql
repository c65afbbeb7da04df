-- needs: clean_orders
SELECT * FROM clean_orders WHERE total_amount > 0 AND order_date <= TIMESTAMP '2025-06-30'
