-- needs: priced_lines
WITH RECURSIVE subtrees(top, category_id) AS (
    SELECT category_id, category_id FROM raw_categories
    UNION
    SELECT top, child.category_id FROM subtrees JOIN raw_categories child ON child.parent_id = subtrees.category_id
)
SELECT top AS category_id, count(DISTINCT s.category_id) AS subtree_size,
       coalesce(sum(amount) FILTER (s.category_id = top), 0)::DECIMAL(32, 2) AS own_revenue,
       coalesce(sum(amount), 0)::DECIMAL(32, 2) AS subtree_revenue, count(DISTINCT order_id) AS subtree_orders
FROM subtrees s LEFT JOIN priced_lines USING (category_id)
GROUP BY top
