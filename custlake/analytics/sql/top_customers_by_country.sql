-- needs: unique_customer_profile
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY total_spend DESC, customer_id))::INTEGER AS spend_rank,
       customer_id, full_name, total_orders, total_spend, customer_segment,
       total_spend::DOUBLE / (sum(total_spend) OVER (PARTITION BY country))::DOUBLE AS country_share
FROM unique_customer_profile
WHERE total_orders > 0
QUALIFY spend_rank <= 10
