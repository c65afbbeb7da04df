-- Every value at any depth of every document that is a JSON object, under its path and read as each kind it has.
SELECT collection, item_id, member.fullkey AS path, member.type AS kind, member.value AS content,
       CASE WHEN kind = 'VARCHAR' THEN content ->> '$' END AS text,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN content::DOUBLE END AS number,
       CASE WHEN kind = 'BOOLEAN' THEN content::BOOLEAN END AS flag,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND text >= '0001'
            THEN try_strptime(text, '%Y-%m-%dT%H:%M:%S') END AS moment
FROM (
    SELECT 'support' AS collection, ticket_id AS item_id, try_cast(doc AS JSON) AS doc FROM support_docs
    UNION ALL SELECT 'campaigns', contact_id, try_cast(doc AS JSON) FROM campaign_docs
), json_tree(doc) AS member
WHERE json_type(doc) = 'OBJECT'
