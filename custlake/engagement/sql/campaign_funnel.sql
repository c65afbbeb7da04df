-- needs: campaign_contacts
SELECT *, clicked / sent AS click_rate, total_cost::DOUBLE / nullif(clicked, 0) AS cost_per_click
FROM (
    SELECT campaign, channel, count(*) AS sent, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (c.opened OR c.clicked) AS opened, count(*) FILTER (c.clicked) AS clicked,
           count(*) FILTER (c.unsubscribed) AS unsubscribed, coalesce(sum(cost), 0)::DECIMAL(22, 2) AS total_cost
    FROM campaign_contacts c
    WHERE campaign IS NOT NULL AND NOT holdout
    GROUP BY campaign, channel
)
