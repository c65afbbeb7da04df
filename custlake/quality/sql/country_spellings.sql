-- needs: country_codes
SELECT spelling, coalesce(code, upper(spelling)) AS country_code, code IS NOT NULL AS mapped,
       count(*) AS row_count, count(DISTINCT customer_id) AS customer_ids
FROM (SELECT customer_id, lower(trim(country, ' ')) AS spelling FROM raw_customers)
LEFT JOIN country_codes USING (spelling)
GROUP BY spelling, code
