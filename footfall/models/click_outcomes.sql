-- Whether each show from $cut_s on was clicked within ten minutes.
SELECT seq, EXISTS (SELECT 1 FROM promo_events c
                    WHERE c.behavior = 'click' AND c.user_id = s.user_id AND c.ad_id = s.ad_id
                      AND c.ts_s BETWEEN s.ts_s AND s.ts_s + 600) AS clicked
FROM promo_events s
WHERE behavior = 'show' AND user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s >= $cut_s
