-- needs: buyer_values
SELECT * EXCLUDE (everything), cumulative_spend::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN cumulative_spend - total_spend < everything * 0.8 THEN 'A'
            WHEN cumulative_spend - total_spend < everything * 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM (
    SELECT customer_id, monetary AS total_spend, row_number() OVER ranked AS spend_rank,
           (sum(monetary) OVER ranked)::DECIMAL(22, 2) AS cumulative_spend, sum(monetary) OVER () AS everything
    FROM buyer_values
    WINDOW ranked AS (ORDER BY monetary DESC, customer_id)
)
