SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, *
FROM (
    SELECT write_no, count(origin) AS row_count, count(DISTINCT t) AS distinct_rows,
           (10 * count(origin) - count(t.customer_id) - count(t.zip_code) - coalesce(sum(list_count(
               [t.first_name, t.last_name, t.email, t.phone, t.address, t.city, t.state, t.country])), 0))::BIGINT
               AS null_values,
           sum(length(concat(t.first_name, t.last_name, t.email, t.phone,
                             t.address, t.city, t.state, t.country)))::BIGINT
               AS text_length
    FROM (VALUES (1, 'prior'), (2, 'current'), (3, 'current'), (3, 'prior')) AS writes(write_no, holds)
    LEFT JOIN (
        SELECT 'prior' AS origin, t FROM prior_customers t UNION ALL SELECT 'current', t FROM raw_customers t
    ) ON origin = holds
    GROUP BY write_no
)
