SELECT collection, attribute, count(kind) AS doc_count,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
       CASE WHEN kinds = 'double,long' THEN 'double' WHEN count(DISTINCT kind) = 1 THEN kinds
            ELSE 'string' END AS landed_kind
FROM (
    SELECT collection, member.key AS attribute,
           CASE member.type WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
                WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long' WHEN 'VARCHAR' THEN 'string'
                WHEN 'OBJECT' THEN 'struct' END AS kind
    FROM (
        SELECT 'CustomerSupport' AS collection, try_cast(doc AS JSON) AS doc FROM support_docs
        UNION ALL SELECT 'EnterpriseCampaigns', try_cast(doc AS JSON) FROM campaign_docs
    ), json_each(doc) AS member
    WHERE json_type(doc) = 'OBJECT'
)
GROUP BY collection, attribute
