WITH RECURSIVE wishes AS (
    SELECT category_id, list(DISTINCT user_id) AS wanted_by
    FROM behavior_events
    WHERE behavior IN ('cart', 'fav', 'buy') AND user_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY category_id
), baskets AS (
    SELECT count(DISTINCT user_id) AS n FROM (SELECT unnest(wanted_by) AS user_id FROM wishes)
), frequent (categories, wanted_by) AS (
    SELECT [category_id], wanted_by FROM wishes, baskets WHERE 100 * len(wanted_by) >= greatest(n, 500)
    UNION ALL
    SELECT list_append(categories, category_id), list_intersect(frequent.wanted_by, wishes.wanted_by) AS by_all
    FROM frequent, wishes, baskets
    WHERE category_id > categories[-1] AND 100 * len(by_all) >= greatest(n, 500)
), rules AS (
    SELECT [other FOR other IN categories IF other <> consequent] AS others, consequent, users
    FROM (SELECT categories, unnest(categories) AS consequent, len(wanted_by) AS users FROM frequent)
)
SELECT array_to_string(others, ',') AS antecedent, consequent, users, users / len(frequent.wanted_by) AS confidence,
       confidence / (len(wishes.wanted_by) / n) AS lift
FROM rules JOIN frequent ON categories = others JOIN wishes ON category_id = consequent, baskets
WHERE confidence >= 0.5
