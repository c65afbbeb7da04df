-- needs: unique_customer_profile, support_tickets, campaign_contacts
SELECT customer_id, country, customer_segment, total_orders, total_spend,
       count(ticket_id) AS ticket_count, count(opened_at) FILTER (closed_at IS NULL) AS open_tickets,
       avg(rating) AS avg_rating, max(opened_at) AS last_ticket_at,
       count(contact_id) AS contact_count, count(*) FILTER (clicked) AS click_count,
       count(*) FILTER (activity.unsubscribed) > 0 AS unsubscribed, max(sent_at) AS last_contact_at
FROM unique_customer_profile
LEFT JOIN (
    SELECT * FROM support_tickets WHERE parsed
    UNION ALL BY NAME SELECT * FROM campaign_contacts WHERE parsed AND NOT holdout
) activity USING (customer_id)
GROUP BY customer_id, country, customer_segment, total_orders, total_spend
