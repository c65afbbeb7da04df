-- needs: silver_customers
SELECT *,
       CASE WHEN customer_id IS NULL THEN 'null_customer_id' WHEN email IS NULL THEN 'null_email'
            WHEN NOT regexp_full_match(email, '[^@]+@[^@]+[^\n\r\x{85}\x{2028}\x{2029}][^@]+') THEN 'bad_email'
       END AS reason,
       coalesce(customer_id IN (SELECT customer_id FROM silver_customers), false) AS id_survives
FROM raw_customers
WHERE reason IS NOT NULL
