-- needs: unique_orders, unique_customers
WITH months AS (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
           count(DISTINCT customer_id) AS buyers, sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM unique_orders JOIN unique_customers USING (customer_id)
    GROUP BY ALL
)
SELECT m.*,
       (sum(m.revenue) OVER (PARTITION BY m.country, year(m.order_month) ORDER BY m.order_month))::DECIMAL(22, 2)
           AS year_to_date,
       ago.revenue AS year_ago_revenue, (m.revenue - ago.revenue)::DOUBLE / ago.revenue::DOUBLE AS growth
FROM months m
LEFT JOIN months ago ON ago.country IS NOT DISTINCT FROM m.country AND ago.order_month + INTERVAL 1 YEAR = m.order_month
