-- needs: document_members
SELECT contact_id, customer_id, count(path) > 0 AS parsed,
       max(text) FILTER (path = '$.campaign') AS campaign,
       max(lower(trim(text, ' '))) FILTER (path = '$.channel') AS channel,
       max(moment) FILTER (path = '$.sent_at') AS sent_at,
       max(try_cast(content ->> '$' AS DECIMAL(12, 2)))
           FILTER (path = '$.cost' AND (number IS NOT NULL OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')))
           AS cost,
       max(text) FILTER (path = '$.offer.code') AS offer_code,
       count(*) FILTER (path = '$.holdout' AND flag) > 0 AS holdout,
       count(*) FILTER (is_response AND text = 'open') > 0 AS opened,
       count(*) FILTER (is_response AND text = 'click') > 0 AS clicked,
       count(*) FILTER (is_response AND text = 'unsubscribe') > 0 AS unsubscribed
FROM campaign_docs
LEFT JOIN (SELECT *, regexp_full_match(path, '\$\.responses\[\d+\]\.type') AS is_response FROM document_members)
    ON collection = 'campaigns' AND item_id = contact_id
GROUP BY contact_id, customer_id
