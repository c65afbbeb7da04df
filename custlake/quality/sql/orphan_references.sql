SELECT customer_id, count(*) FILTER (kind = 'order') AS order_rows, count(*) FILTER (kind = 'ticket') AS ticket_rows,
       count(*) FILTER (kind = 'contact') AS contact_rows,
       EXISTS (SELECT 1 FROM prior_customers p WHERE p.customer_id = used.customer_id) AS in_prior_extract
FROM (
    SELECT 'order' AS kind, customer_id FROM raw_orders
    UNION ALL SELECT 'ticket', customer_id FROM support_docs
    UNION ALL SELECT 'contact', customer_id FROM campaign_docs
) used
ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
