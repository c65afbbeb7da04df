-- needs: gold_order_fact, gold_customer_profile
SELECT customer_id, count(*) AS records,
       (SELECT count(*) FROM gold_customer_profile p WHERE p.customer_id = c.customer_id) AS profile_rows,
       coalesce(o.n, 0) AS true_orders, coalesce(o.amount, 0)::DECIMAL(22, 2) AS true_spend,
       (SELECT count(*) FROM silver_orders s WHERE s.customer_id = c.customer_id) AS silver_rows,
       coalesce(f.n, 0) AS fact_rows, coalesce(f.amount - o.amount, 0)::DECIMAL(22, 2) AS overstated_spend
FROM silver_customers c
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(total_amount) AS amount FROM countable_orders GROUP BY ALL) o
    USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(total_amount) AS amount FROM gold_order_fact GROUP BY ALL) f
    USING (customer_id)
GROUP BY c.customer_id, o.n, o.amount, f.n, f.amount
HAVING count(*) > 1
