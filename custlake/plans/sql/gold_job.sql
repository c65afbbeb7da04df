-- needs: gold_order_fact, gold_customer_profile
SELECT 'order_fact' AS table_name,
       'order_id,customer_id,customer_sk,first_name,last_name,email,country,order_date,status,total_amount,'
           || 'ingestion_date' AS column_names,
       count(*) AS row_count, count(DISTINCT customer_id) AS customer_ids, count(*) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_amount
FROM gold_order_fact
UNION ALL
SELECT 'customer_profile',
       'customer_id,customer_sk,full_name,email,phone,city,state,zip_code,country,source_system,total_orders,'
           || 'total_spend,avg_order_value,first_order_date,last_order_date,days_since_last_order,customer_segment,'
           || 'ingestion_date',
       count(*), count(DISTINCT customer_id), coalesce(sum(total_orders), 0)::BIGINT,
       coalesce(sum(total_spend), 0)::DECIMAL(22, 2)
FROM gold_customer_profile
