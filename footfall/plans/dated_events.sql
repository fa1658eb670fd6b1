-- The shop events with the day and the end of the hour of their time.
SELECT *, make_timestamp(ts_s * 1000000)::DATE AS day, (floor(ts_s / 3600)::BIGINT + 1) * 3600000 AS hour_end_ms
FROM behavior_events
