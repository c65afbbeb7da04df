SELECT * FROM raw_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, status, total_amount
FROM order_updates
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_kind <> 'delete'
