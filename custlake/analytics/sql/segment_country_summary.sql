-- needs: gold_customer_profile
SELECT ['both', 'country', 'segment', 'all'][grouping(country, customer_segment) + 1] AS level,
       country, customer_segment,
       count(*) AS profiles, count(DISTINCT customer_id) AS customer_ids,
       coalesce(sum(p.total_orders), 0)::BIGINT AS total_orders,
       coalesce(sum(p.total_spend), 0)::DECIMAL(22, 2) AS total_spend,
       coalesce(sum(p.total_spend)::DOUBLE / nullif(sum(p.total_orders), 0), 0) AS avg_order_value
FROM gold_customer_profile p
GROUP BY CUBE (country, customer_segment)
