-- needs: purchases
SELECT order_month, order_count, p25, p50, p75, p99, amounts[-1] AS max_amount,
       len([amount FOR amount IN amounts IF amount > p75 + 3 * (p75 - p25)]) AS outliers
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
           list(total_amount ORDER BY total_amount) AS amounts,
           amounts[(order_count * 25 + 99) // 100] AS p25, amounts[(order_count * 50 + 99) // 100] AS p50,
           amounts[(order_count * 75 + 99) // 100] AS p75, amounts[(order_count * 99 + 99) // 100] AS p99
    FROM purchases
    GROUP BY order_month
)
