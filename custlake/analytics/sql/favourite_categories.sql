-- needs: purchases, priced_lines
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category_id))::INTEGER AS category_rank,
       category_id, sum(amount)::DECIMAL(32, 2) AS spend, sum(quantity)::BIGINT AS units,
       spend::DOUBLE / (sum(spend) OVER (PARTITION BY customer_id))::DOUBLE AS spend_share
FROM priced_lines JOIN (SELECT DISTINCT order_id, customer_id FROM purchases) USING (order_id)
GROUP BY customer_id, category_id
QUALIFY category_rank <= 3
