-- Every row of the source tables as a JSON object, so that tables with different columns can be measured alike.
SELECT 'raw_customers' AS source, to_json(t) AS content FROM raw_customers t
UNION ALL SELECT 'prior_customers', to_json(t) FROM prior_customers t
UNION ALL SELECT 'raw_orders', to_json(t) FROM raw_orders t
UNION ALL SELECT 'raw_order_lines', to_json(t) FROM raw_order_lines t
UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
UNION ALL SELECT 'raw_categories', to_json(t) FROM raw_categories t
UNION ALL SELECT 'support_docs', to_json(t) FROM support_docs t
UNION ALL SELECT 'campaign_docs', to_json(t) FROM campaign_docs t
