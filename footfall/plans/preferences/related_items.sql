WITH wants AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS users FROM ${wanted_items})
SELECT a.item_id, row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INT AS rank,
       b.item_id AS related_item_id, count(*) AS shared_users, count(*) / sqrt(a.users * b.users) AS similarity
FROM wants a
JOIN wants b ON b.user_id = a.user_id AND b.item_id <> a.item_id
GROUP BY a.item_id, b.item_id, a.users, b.users
QUALIFY rank <= 10
