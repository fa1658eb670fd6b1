-- The three most viewed items of each sliding hour of an enclosing `events`.
WITH counts AS (
    SELECT (floor(ts_s / 300)::BIGINT + step) * 300000 AS window_end_ms, item_id, count(*) AS view_count
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM events)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL
    GROUP BY ALL
)
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id)::INT AS rank,
       item_id, view_count
FROM counts
QUALIFY rank <= 3
