-- The page views that have a time.
SELECT * FROM ${dated_events} WHERE behavior = 'pv' AND ts_s IS NOT NULL
