SELECT 'feed' AS topic, false AS has_key, line, strlen(line)::INT AS value_bytes FROM text_feed
