-- needs: purchases
WITH members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM purchases GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS month_no, cohort_size,
       count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention,
       sum(total_amount)::DECIMAL(22, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_no))::DOUBLE / cohort_size AS value_per_customer
FROM purchases JOIN members USING (customer_id)
GROUP BY cohort_month, month_no, cohort_size
