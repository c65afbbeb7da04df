-- needs: silver_customers, silver_orders
SELECT 'customers' AS table_name,
       'customer_id,first_name,last_name,email,phone,address,city,state,zip_code,country,customer_sk,'
           || 'ingestion_date,source_system,record_hash' AS column_names,
       count(*) AS row_count, count(DISTINCT customer_id) AS customer_ids, 0::DECIMAL(22, 2) AS total_amount
FROM silver_customers
UNION ALL
SELECT 'orders', 'order_id,customer_id,order_date,status,total_amount',
       count(*), count(DISTINCT customer_id), coalesce(sum(total_amount), 0)::DECIMAL(22, 2)
FROM silver_orders
