SELECT seq, user_id, item_id, behavior, ts_s FROM behavior_events WHERE user_id % 2 = 0
