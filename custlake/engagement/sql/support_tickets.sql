-- needs: document_members
SELECT ticket_id, customer_id, count(path) > 0 AS parsed,
       max(moment) FILTER (path = '$.opened_at') AS opened_at,
       max(moment) FILTER (path = '$.closed_at') AS closed_at,
       max(lower(trim(text, ' '))) FILTER (path = '$.channel') AS channel,
       max(text) FILTER (path = '$.topic') AS topic,
       max(CASE WHEN number = 1 OR text = 'high' THEN 1 WHEN number = 2 OR text = 'normal' THEN 2
                WHEN number = 3 OR text = 'low' THEN 3 END) FILTER (path = '$.priority') AS priority,
       max(number) FILTER (path = '$.rating') AS rating,
       max(flag) FILTER (path = '$.escalated') AS escalated,
       coalesce(string_agg(text, ',' ORDER BY length(path), path)
                    FILTER (regexp_full_match(path, '\$\.tags(\[\d+\])?')),
                max('') FILTER (path = '$.tags' AND kind = 'ARRAY')) AS tags,
       max(text) FILTER (path = '$.agent.team') AS agent_team,
       max(json_array_length(content)::INTEGER) FILTER (path = '$.messages' AND kind = 'ARRAY') AS message_count
FROM support_docs LEFT JOIN document_members ON collection = 'support' AND item_id = ticket_id
GROUP BY ticket_id, customer_id
