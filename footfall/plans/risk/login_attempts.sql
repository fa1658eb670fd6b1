-- The logins with a user, a time and a clear outcome.
SELECT * FROM login_events WHERE user_id IS NOT NULL AND ts_s IS NOT NULL AND outcome IN ('success', 'fail')
