WITH RECURSIVE subtree (root, member) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT root, category_id FROM subtree JOIN categories ON parent_id = member
)
SELECT root AS category_id, count(DISTINCT member) AS subtree_size, count(seq) FILTER (member = root) AS own_views,
       count(seq) AS total_views, count(DISTINCT user_id) AS visitors
FROM subtree
LEFT JOIN behavior_events ON behavior_events.category_id = member AND behavior = 'pv'
GROUP BY root
