-- needs: purchases, cleaned_rows
SELECT p.*, if(is_open, revision_id, NULL) AS revision_id, if(is_open, email, NULL) AS email,
       if(is_open, city, NULL) AS city, if(is_open, state, NULL) AS state
FROM purchases p
ASOF LEFT JOIN (
    SELECT *, change_kind <> 'delete' AS is_open FROM cleaned_rows WHERE origin = 'log'
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY revision_id DESC) = 1
) r ON r.customer_id = p.customer_id AND p.order_date >= r.changed_at
