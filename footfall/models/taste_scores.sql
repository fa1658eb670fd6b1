-- The taste model's score for every user and every item that they had not seen before $cut_s.
WITH past AS (
    SELECT * FROM behavior_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s < $cut_s
), homes AS (
    SELECT item_id, coalesce(category_id::VARCHAR, '') AS home
    FROM past
    GROUP BY item_id, category_id
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY home = '', count(*) DESC, category_id) = 1
), seen AS (
    SELECT DISTINCT user_id, item_id, home FROM past JOIN homes USING (item_id)
), items AS (
    SELECT item_id, home, count(*) AS users, sum(users) OVER (PARTITION BY home) AS in_home, sum(users) OVER () AS in_all
    FROM seen
    GROUP BY item_id, home
), histories AS (
    SELECT user_id, list(item_id) AS history FROM seen GROUP BY user_id
)
SELECT user_id, item_id, users,
       (coalesce(own, 0) + $prior_items * in_home / in_all) / (len(history) + $prior_items) * users / in_home AS score
FROM histories
JOIN items ON NOT list_contains(history, item_id)
LEFT JOIN (SELECT user_id, home, count(*) AS own FROM seen GROUP BY ALL) USING (user_id, home)
