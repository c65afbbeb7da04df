-- needs: customer_extract_diff
SELECT * EXCLUDE (source_system),
       if(customer_id IN (SELECT customer_id FROM customer_extract_diff), DATE '2025-06-30', DATE '2025-05-31')
           AS loaded_on,
       false AS is_deleted
FROM silver_customers
UNION ALL
SELECT * EXCLUDE (source_system), DATE '2025-05-31', true
FROM prior_silver_customers ANTI JOIN silver_customers USING (customer_id)
