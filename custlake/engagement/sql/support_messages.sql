-- needs: document_members
SELECT ticket_id, customer_id, regexp_extract(path, '\d+')::INTEGER + 1 AS message_no,
       max(text) FILTER (regexp_full_match(path, '\$\.messages\[\d+\]\.sender')) AS sender,
       max(moment) FILTER (regexp_full_match(path, '\$\.messages\[\d+\]\.at')) AS sent_at,
       max(text) FILTER (regexp_full_match(path, '\$\.messages\[\d+\]\.text')) AS body
FROM support_docs JOIN document_members ON collection = 'support' AND item_id = ticket_id
WHERE starts_with(path, '$.messages[')
GROUP BY ticket_id, customer_id, message_no
