-- needs: unique_orders, support_tickets, campaign_contacts, silver_customers
WITH events AS (
    SELECT customer_id, order_date AS event_at, 'order' AS event_kind, order_id AS source_id, status AS detail,
           total_amount
    FROM unique_orders
    UNION ALL SELECT customer_id, opened_at, 'ticket', ticket_id, topic, NULL FROM support_tickets
    UNION ALL SELECT customer_id, sent_at, 'contact', contact_id, campaign, NULL
    FROM campaign_contacts WHERE NOT holdout
    UNION ALL SELECT DISTINCT customer_id, changed_at, 'account', revision_id, change_kind, NULL FROM customer_revisions
), numbered AS (
    SELECT *, row_number() OVER earlier AS event_no,
           event_at::DATE - (max(event_at) FILTER (event_kind = 'order') OVER earlier)::DATE AS days
    FROM events
    WHERE event_at <= TIMESTAMP '2025-06-30' AND customer_id IN (SELECT customer_id FROM silver_customers)
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY event_at, event_kind, source_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, event_no, event_at, event_kind, source_id, detail, total_amount,
       CASE WHEN days <= 90 THEN 'Active' WHEN days <= 365 THEN 'Churned' ELSE 'Inactive' END AS segment_before
FROM numbered
