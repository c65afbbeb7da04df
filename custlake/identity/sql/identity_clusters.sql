WITH RECURSIVE held AS (
    SELECT customer_id, lower(trim(email, ' ')) AS link FROM raw_customers WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS link FROM raw_customers WHERE length(link) >= 7
), links AS (
    SELECT * FROM held WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY link) <= 20
), reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN links a ON a.customer_id = other_id JOIN links b USING (link)
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS person_size FROM reached GROUP BY customer_id
