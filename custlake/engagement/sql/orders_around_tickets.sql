-- needs: support_tickets, purchases
SELECT ticket_id, customer_id, opened_at,
       first(order_id ORDER BY order_date DESC, order_id DESC) FILTER (order_date <= opened_at) AS last_order_id,
       count(*) FILTER (is_before) AS orders_before,
       coalesce(sum(total_amount) FILTER (is_before), 0)::DECIMAL(22, 2) AS spend_before,
       count(*) FILTER (is_after) AS orders_after,
       coalesce(sum(total_amount) FILTER (is_after), 0)::DECIMAL(22, 2) AS spend_after
FROM (
    SELECT *, order_date BETWEEN opened_at - INTERVAL 720 HOURS AND opened_at AS is_before,
           order_date > opened_at AND order_date <= opened_at + INTERVAL 720 HOURS AS is_after
    FROM support_tickets LEFT JOIN purchases USING (customer_id)
    WHERE customer_id IS NOT NULL AND opened_at IS NOT NULL
)
GROUP BY ticket_id, customer_id, opened_at
