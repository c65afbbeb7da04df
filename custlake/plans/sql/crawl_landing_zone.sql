-- needs: source_rows, source_columns
SELECT CASE source WHEN 'support_docs' THEN 'customersupport' WHEN 'campaign_docs' THEN 'enterprisecampaigns'
            ELSE replace(source, 'raw_', '') END AS table_name,
       column_name, column_no, data_type,
       (SELECT count(*) FROM source_rows r WHERE r.source = c.source) AS row_count
FROM source_columns c
