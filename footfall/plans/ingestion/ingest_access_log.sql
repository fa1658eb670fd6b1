SELECT seq, ip, user_id, ts_s * 1000 AS event_time_ms, method, url FROM ${valid_requests}
