-- needs: addressed_contacts, purchases
SELECT campaign, count(*) FILTER (NOT holdout) AS treated, count(*) FILTER (holdout) AS controls,
       count(*) FILTER (NOT holdout AND bought) AS treated_buyers,
       count(*) FILTER (holdout AND bought) AS control_buyers,
       treated_buyers / nullif(treated, 0) AS treated_rate, control_buyers / nullif(controls, 0) AS control_rate,
       treated_rate / nullif(control_rate, 0) AS lift
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM purchases p
        WHERE p.customer_id = c.customer_id AND order_date BETWEEN sent_at AND sent_at + INTERVAL 168 HOURS) AS bought
    FROM addressed_contacts c
    QUALIFY row_number() OVER (PARTITION BY campaign, customer_id ORDER BY sent_at, contact_id) = 1
)
GROUP BY campaign
