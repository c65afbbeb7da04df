-- needs: silver_customers
SELECT * EXCLUDE (source_system), count(*) OVER (PARTITION BY customer_id) AS records
FROM silver_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY len([v FOR v IN [first_name, last_name, email, phone, address, city, state, zip_code, country]
                  IF v <> '']) DESC,
             first_name, last_name, email, phone, address, city, state, zip_code, country
) = 1
