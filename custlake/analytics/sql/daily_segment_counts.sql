-- needs: purchases
WITH days AS (
    SELECT d::DATE AS as_of_date FROM generate_series(DATE '2022-07-01', DATE '2025-06-30', INTERVAL 1 DAY) t(d)
), ages AS (
    SELECT as_of_date, as_of_date - order_date::DATE AS age
    FROM (SELECT *, as_of_date::TIMESTAMP AS midnight FROM days, (SELECT DISTINCT customer_id FROM purchases)) grid
    ASOF JOIN purchases p ON p.customer_id = grid.customer_id AND grid.midnight >= p.order_date
)
SELECT as_of_date, count(*) FILTER (age <= 90) AS active, count(*) FILTER (age BETWEEN 91 AND 365) AS churned,
       count(*) FILTER (age > 365) AS inactive
FROM days LEFT JOIN ages USING (as_of_date)
GROUP BY as_of_date
