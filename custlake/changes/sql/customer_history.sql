-- needs: cleaned_rows
WITH entries AS (
    SELECT *, CASE WHEN change_kind <> 'delete' THEN
                   to_json([first_name, last_name, email, phone, address, city, state, zip_code, country])
           END AS details
    FROM cleaned_rows
    WHERE origin = 'log' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY revision_id DESC) = 1
), turns AS (
    SELECT * FROM entries
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT customer_id, (count(details) OVER in_order)::INTEGER AS version_no,
       first_name, last_name, email, phone, address, city, state, zip_code, country, record_hash,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY customer_id ORDER BY changed_at)
QUALIFY details IS NOT NULL
