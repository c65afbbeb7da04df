-- needs: silver_customers, prior_silver_customers
SELECT customer_id,
       CASE WHEN p.records IS NULL THEN 'added' WHEN c.records IS NULL THEN 'removed'
            WHEN p.hashes <> c.hashes THEN 'hash_changed' ELSE 'details_changed' END AS change_kind,
       coalesce(len(p.records), 0) AS prior_records, coalesce(len(c.records), 0) AS current_records
FROM (
    SELECT customer_id, list_sort(list(to_json(t)::VARCHAR)) AS records, list_sort(list(DISTINCT record_hash)) AS hashes
    FROM prior_silver_customers t GROUP BY customer_id
) p
FULL JOIN (
    SELECT customer_id, list_sort(list(to_json(t)::VARCHAR)) AS records, list_sort(list(DISTINCT record_hash)) AS hashes
    FROM silver_customers t GROUP BY customer_id
) c USING (customer_id)
WHERE p.records IS DISTINCT FROM c.records
