WITH events AS (SELECT * FROM behavior_events)
SELECT * FROM ${running_bit_counts}
