-- needs: source_rows, source_columns
SELECT table_schema AS source_database, table_name, 'mysql-data/' || table_schema || '/' || table_name AS folder,
       array_to_string(names, ',') AS column_names,
       count(content) AS row_count, count(DISTINCT content) AS distinct_rows,
       coalesce(sum(len([n FOR n IN names IF json_type(content, n) = 'NULL'])), 0)::BIGINT AS null_values
FROM source_catalog
JOIN (SELECT source, list(column_name ORDER BY column_no) AS names FROM source_columns GROUP BY source) described
    ON described.source = 'raw_' || table_name
LEFT JOIN source_rows USING (source)
WHERE table_schema IN ('UserService', 'OrderService', 'ProductService')
GROUP BY table_schema, table_name, names
