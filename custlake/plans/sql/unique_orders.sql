-- needs: silver_orders
SELECT * FROM silver_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, total_amount DESC, customer_id, status) = 1
