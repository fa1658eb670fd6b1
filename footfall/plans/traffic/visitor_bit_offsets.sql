SELECT *, count(*) OVER (PARTITION BY bit_offset) AS users_on_bit
FROM (SELECT DISTINCT user_id, ${visitor_bit} AS bit_offset FROM behavior_events WHERE user_id IS NOT NULL)
