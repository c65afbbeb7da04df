SELECT order_id, line_count, line_total, CASE WHEN totals = 1 THEN total END AS order_total,
       CASE WHEN totals IS NULL THEN 'no_order' WHEN totals = 0 THEN 'no_total'
            WHEN totals > 1 THEN 'conflicting_totals'
            WHEN incomplete THEN 'incomplete_lines' WHEN line_total <> total THEN 'mismatch' END AS finding
FROM (
    SELECT order_id, count(*) AS line_count, bool_or(quantity IS NULL OR unit_price IS NULL) AS incomplete,
           coalesce(sum(quantity * unit_price::DECIMAL(22, 2)), 0)::DECIMAL(32, 2) AS line_total
    FROM (SELECT DISTINCT * FROM raw_order_lines WHERE order_id IS NOT NULL)
    GROUP BY order_id
)
LEFT JOIN (
    SELECT order_id, count(DISTINCT total_amount) AS totals, max(total_amount) AS total
    FROM raw_orders GROUP BY order_id
) USING (order_id)
WHERE finding IS NOT NULL
