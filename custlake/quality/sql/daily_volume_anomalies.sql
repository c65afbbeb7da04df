SELECT *, CASE WHEN row_count > 2 * usual_count THEN 'spike' WHEN row_count < usual_count / 2 THEN 'gap'
               ELSE 'normal' END AS verdict
FROM (
    SELECT order_day, count(order_date) AS row_count,
           median(count(order_date)) OVER (ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_count
    FROM (SELECT d::DATE AS order_day FROM generate_series(DATE '2021-07-01', DATE '2025-06-29', INTERVAL 1 DAY) t(d))
    LEFT JOIN raw_orders ON order_date::DATE = order_day
    GROUP BY order_day
)
WHERE order_day >= DATE '2021-08-01'
