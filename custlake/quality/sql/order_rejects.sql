-- needs: silver_customers
SELECT o.*, concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' WHEN known.customer_id IS NULL THEN 'unknown_customer'
         WHEN accepted.customer_id IS NULL THEN 'rejected_customer' END,
    CASE WHEN total_amount IS NULL THEN 'null_amount' WHEN total_amount <= 0 THEN 'amount_not_positive' END,
    CASE WHEN order_date IS NULL THEN 'null_date' WHEN order_date > TIMESTAMP '2025-06-30' THEN 'future_date' END
) AS reasons
FROM raw_orders o
LEFT JOIN (SELECT DISTINCT customer_id FROM raw_customers) known ON known.customer_id = o.customer_id
LEFT JOIN (SELECT DISTINCT customer_id FROM silver_customers) accepted ON accepted.customer_id = o.customer_id
WHERE reasons <> ''
