-- needs: order_rejects, gold_order_fact
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (layer = 'bronze') AS bronze_rows,
       coalesce(sum(total_amount) FILTER (layer = 'bronze'), 0)::DECIMAL(22, 2) AS bronze_amount,
       count(*) FILTER (layer = 'rejected') AS rejected_rows,
       coalesce(sum(total_amount) FILTER (layer = 'rejected'), 0)::DECIMAL(22, 2) AS rejected_amount,
       count(*) FILTER (layer = 'silver') - bronze_rows + rejected_rows AS copied_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       coalesce(sum(total_amount) FILTER (layer = 'silver'), 0)::DECIMAL(22, 2) AS silver_amount,
       count(*) FILTER (layer = 'gold') AS gold_rows,
       coalesce(sum(total_amount) FILTER (layer = 'gold'), 0)::DECIMAL(22, 2) AS gold_amount
FROM (
    SELECT 'bronze' AS layer, order_date, total_amount FROM raw_orders
    UNION ALL SELECT 'rejected', order_date, total_amount FROM order_rejects
    UNION ALL SELECT 'silver', order_date, total_amount FROM silver_orders
    UNION ALL SELECT 'gold', order_date, total_amount FROM gold_order_fact
)
GROUP BY order_month
