WITH scores AS (
    SELECT user_id, related_item_id AS item_id, sum(shared_users)::BIGINT AS score
    FROM ${wanted_items} JOIN ${related_items} USING (item_id)
    GROUP BY user_id, related_item_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM scores ANTI JOIN behavior_events USING (user_id, item_id)
QUALIFY rank <= 5
