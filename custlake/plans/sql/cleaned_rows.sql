-- Every row of both customer extracts and of the change log, cleaned, with whether it passes each e-mail policy.
-- needs: country_codes
SELECT *,
       md5(customer_id::VARCHAR) AS customer_sk,
       'bronze' AS source_system,
       md5(concat_ws('||', customer_id::VARCHAR, first_name, last_name, email)) AS record_hash
FROM (
    SELECT origin, revision_id, change_kind, changed_at,
           customer_id IS NOT NULL
               AND regexp_full_match(email, '[^@]+@[^@]+[^\n\r\x{85}\x{2028}\x{2029}][^@]+') AS lenient,
           customer_id IS NOT NULL AND regexp_full_match(email, '[^@]+@[^@]+[.][^@]+') AS strict,
           customer_id,
           trim(first_name, ' ') AS first_name,
           trim(last_name, ' ') AS last_name,
           lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
           trim(address, ' ') AS address,
           trim(city, ' ') AS city,
           trim(state, ' ') AS state,
           zip_code::VARCHAR AS zip_code,
           coalesce(code, upper(trim(country, ' '))) AS country
    FROM (
        SELECT 'current' AS origin, * FROM raw_customers
        UNION ALL BY NAME SELECT 'prior' AS origin, * FROM prior_customers
        UNION ALL BY NAME SELECT 'log' AS origin, * FROM customer_revisions
    )
    LEFT JOIN country_codes ON spelling = lower(trim(country, ' '))
)
