-- The totals are rebuilt in full just before and just after every batch.
WITH moments AS (
    SELECT batch_no, is_after, batch_no - 1 + is_after::INTEGER AS upto
    FROM (SELECT DISTINCT batch_no FROM order_updates), (VALUES (false), (true)) AS t(is_after)
), winners AS (
    SELECT m.batch_no, is_after, u.* EXCLUDE (batch_no)
    FROM moments m JOIN order_updates u ON u.batch_no <= upto
    QUALIFY row_number() OVER (PARTITION BY m.batch_no, is_after, order_id ORDER BY changed_at DESC, update_id DESC) = 1
), counted AS (
    SELECT * FROM (
        SELECT * FROM (SELECT * FROM moments, raw_orders) ANTI JOIN winners USING (batch_no, is_after, order_id)
        UNION ALL BY NAME SELECT * FROM winners WHERE change_kind <> 'delete'
    )
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount > 0 AND order_date <= TIMESTAMP '2025-07-31'
)
SELECT batch_no, customer_id, count(*) FILTER (is_after) AS total_orders,
       coalesce(sum(total_amount) FILTER (is_after), 0)::DECIMAL(22, 2) AS total_spend,
       min(order_date) FILTER (is_after) AS first_order_date, max(order_date) FILTER (is_after) AS last_order_date
FROM counted
GROUP BY batch_no, customer_id
HAVING total_orders <> count(*) FILTER (NOT is_after) OR total_spend <> sum(total_amount) FILTER (NOT is_after)
    OR first_order_date <> min(order_date) FILTER (NOT is_after)
    OR last_order_date <> max(order_date) FILTER (NOT is_after)
