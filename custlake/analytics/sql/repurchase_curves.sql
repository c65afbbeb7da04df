-- needs: countable_orders
WITH pauses AS (
    SELECT row_number() OVER in_order AS day_no, day, lead(day) OVER in_order AS next_day
    FROM (SELECT DISTINCT customer_id, order_date::DATE AS day FROM countable_orders)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY day)
), lengths AS (
    SELECT CASE WHEN day_no = 1 THEN 'first_time' WHEN day_no < 5 THEN 'returning' ELSE 'regular' END AS buyer,
           (coalesce(next_day, DATE '2025-06-30') - day)::INTEGER AS pause_days,
           count(next_day) AS ended, count(*) - count(next_day) AS "open"
    FROM pauses GROUP BY ALL
), at_risk AS (
    SELECT *, (
        SELECT sum(ended + "open") FROM lengths WHERE buyer = own.buyer AND pause_days >= own.pause_days
    )::BIGINT AS lasted
    FROM lengths own
)
SELECT *, product(1 - ended / lasted) OVER (PARTITION BY buyer ORDER BY pause_days) AS still_away FROM at_risk
