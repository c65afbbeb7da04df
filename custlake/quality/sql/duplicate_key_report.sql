-- needs: source_rows, source_columns
SELECT source AS table_name, key_value, row_count, distinct_rows,
       coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (variants > 1), '') AS differing_columns
FROM (
    SELECT source, (content ->> if(source = 'raw_orders', 'order_id', 'customer_id'))::BIGINT AS key_value,
           column_name, column_no, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
           count(DISTINCT [content ->> column_name]) AS variants
    FROM source_rows JOIN source_columns USING (source)
    WHERE source IN ('raw_customers', 'raw_orders')
    GROUP BY ALL
)
WHERE key_value IS NOT NULL AND row_count > 1
GROUP BY ALL
