-- needs: addressed_contacts, purchases
SELECT campaign, channel, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT p.*, campaign, channel
    FROM purchases p
    LEFT JOIN addressed_contacts c ON c.customer_id = p.customer_id AND NOT holdout
        AND sent_at BETWEEN order_date - INTERVAL 168 HOURS AND order_date
    QUALIFY row_number() OVER (
        PARTITION BY order_id, p.customer_id, order_date, total_amount ORDER BY sent_at DESC, contact_id DESC) = 1
)
GROUP BY campaign, channel
