WITH used AS (
    SELECT *, max(ts_s) OVER (ORDER BY seq) - ts_s > 3600 AS too_late
    FROM promo_events
    WHERE behavior IN ('show', 'click') AND user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT c.seq, c.user_id, c.ad_id,
       CASE WHEN c.too_late THEN 'too_late' WHEN s.seq IS NULL THEN 'not_shown' ELSE 'verified' END AS verdict,
       s.seq AS show_seq, c.ts_s - s.ts_s AS delay_s
FROM used c
LEFT JOIN used s ON s.behavior = 'show' AND NOT s.too_late AND NOT c.too_late
    AND s.user_id = c.user_id AND s.ad_id = c.ad_id AND s.ts_s BETWEEN c.ts_s - 600 AND c.ts_s
WHERE c.behavior = 'click'
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY s.ts_s DESC, s.seq DESC) = 1
