-- needs: source_rows, source_columns
SELECT source AS table_name, column_name, count(content) AS row_count, count(content) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, max(equal_cells) AS top_count,
       CASE WHEN data_type = 'string' THEN count(*) FILTER (regexp_full_match(cell, ' *')) END AS blank_count,
       CASE WHEN data_type = 'string' THEN count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') END AS padded_count,
       CASE WHEN data_type = 'string' THEN coalesce(max(length(cell)), 0)::INTEGER END AS max_length
FROM (
    SELECT *, content ->> column_name AS cell, count(cell) OVER (PARTITION BY source, column_name, cell) AS equal_cells
    FROM source_columns LEFT JOIN source_rows USING (source)
    WHERE source IN ('raw_customers', 'raw_orders')
)
GROUP BY source, column_name, data_type
