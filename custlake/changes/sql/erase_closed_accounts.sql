WITH closed AS (
    SELECT customer_id, true AS is_closed FROM customer_revisions
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, revision_id DESC) = 1
        AND change_kind = 'delete'
), held AS (
    SELECT 'raw_orders' AS holder, customer_id FROM raw_orders
    UNION ALL SELECT 'raw_customers', customer_id FROM raw_customers
    UNION ALL SELECT 'prior_customers', customer_id FROM prior_customers
    UNION ALL SELECT 'customer_revisions', customer_id FROM customer_revisions
    UNION ALL SELECT 'support_docs', customer_id FROM support_docs
    UNION ALL SELECT 'campaign_docs', customer_id FROM campaign_docs
)
SELECT table_name, count(holder) AS rows_before, count(is_closed) AS rows_affected,
       rows_before - if(table_name = 'raw_orders', 0, rows_affected) AS rows_after,
       count(DISTINCT customer_id) FILTER (is_closed IS NULL) AS customer_ids_after
FROM unnest(['raw_orders', 'raw_customers', 'prior_customers', 'customer_revisions', 'support_docs', 'campaign_docs'])
    AS tables(table_name)
LEFT JOIN held ON holder = table_name
LEFT JOIN closed USING (customer_id)
GROUP BY table_name
