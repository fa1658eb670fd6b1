SELECT (floor(epoch_us(received_at) / 5000000)::BIGINT + 1) * 5000 AS window_end_ms, word, count(*) AS word_count
FROM (
    SELECT received_at, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM text_feed
    WHERE NOT regexp_full_match(line, ' +')
)
GROUP BY ALL
