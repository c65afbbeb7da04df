-- The columns of the source tables, with their types as Spark names them.
SELECT source, split_part(declared, ' ', 1) AS column_name, column_no::INTEGER AS column_no,
       split_part(declared, ' ', 2) AS data_type
FROM (VALUES
    ('raw_customers', ['customer_id bigint', 'first_name string', 'last_name string', 'email string', 'phone string',
                       'address string', 'city string', 'state string', 'zip_code int', 'country string']),
    ('raw_orders', ['order_id bigint', 'customer_id bigint', 'order_date timestamp_ntz', 'status string',
                    'total_amount decimal(12,2)']),
    ('raw_order_lines', ['line_id bigint', 'order_id bigint', 'product_id bigint', 'quantity int',
                         'unit_price decimal(12,2)']),
    ('raw_products', ['product_id bigint', 'product_name string', 'category_id bigint', 'list_price decimal(12,2)',
                      'description string']),
    ('raw_categories', ['category_id bigint', 'parent_id bigint', 'category_name string']),
    ('support_docs', ['ticket_id bigint', 'customer_id bigint', 'doc string']),
    ('campaign_docs', ['contact_id bigint', 'customer_id bigint', 'doc string'])
) AS tables(source, declarations), unnest(declarations) WITH ORDINALITY AS listed(declared, column_no)
