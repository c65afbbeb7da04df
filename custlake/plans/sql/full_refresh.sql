-- needs: gold_customer_profile
SELECT customer_segment, count(*) AS profiles, count(DISTINCT customer_id) AS customer_ids,
       count(*) FILTER (total_orders = 0) AS without_orders,
       sum(total_orders)::BIGINT AS total_orders, sum(total_spend)::DECIMAL(22, 2) AS total_spend
FROM gold_customer_profile
GROUP BY customer_segment
