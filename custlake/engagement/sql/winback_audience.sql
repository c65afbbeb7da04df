-- needs: cross_source_profile
SELECT email, customer_id, full_name, country, total_spend, days_since_last_order
FROM unique_customer_profile
ANTI JOIN (
    SELECT email FROM unique_customer_profile JOIN cross_source_profile USING (customer_id)
    WHERE unsubscribed OR open_tickets > 0 OR last_contact_at >= TIMESTAMP '2025-05-31'
) blocked USING (email)
WHERE customer_segment = 'Churned'
QUALIFY row_number() OVER (PARTITION BY email ORDER BY total_spend DESC, customer_id) = 1
