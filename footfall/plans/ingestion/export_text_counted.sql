SELECT concat(user_id, ',', item_id, ',', category_id, ',', regexp_replace(behavior, '[\r\n]', ' ', 'g'), ',', ts_s) AS line,
       count(*) OVER () AS rows_counted
FROM behavior_events
