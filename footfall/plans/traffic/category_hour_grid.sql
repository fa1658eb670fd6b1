WITH counts AS (
    SELECT category_id, hour(make_timestamp(ts_s * 1000000)) AS hour_of_day, count(*) AS views
    FROM ${timed_views}
    GROUP BY ALL
)
SELECT category_id, hour_of_day::INT AS hour_of_day, category_name, coalesce(views, 0) AS view_count
FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM categories)
LEFT JOIN counts USING (category_id, hour_of_day)
