WITH counts AS (
    SELECT category_id, tag, count(DISTINCT user_id) AS taggers
    FROM (SELECT category_id, user_id, lower(trim(unnest(tags), ' ')) AS tag FROM item_feedback WHERE kind = 'tag')
    WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND tag <> ''
    GROUP BY ALL
)
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY taggers DESC, tag)::INT AS rank, tag, taggers
FROM counts
QUALIFY rank <= 5
