SELECT *, ts_s * 1000 AS event_time_ms FROM ${valid_behavior_lines}
