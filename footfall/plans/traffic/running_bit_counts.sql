-- For each view of an enclosing `events`, the distinct bits of its hour up to its seq.
WITH bits AS (
    SELECT seq, (floor(ts_s / 3600)::BIGINT + 1) * 3600000 AS window_end_ms, ${visitor_bit} AS bit
    FROM events
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT seq, window_end_ms, count(DISTINCT bit) OVER (PARTITION BY window_end_ms ORDER BY seq) AS uv FROM bits
