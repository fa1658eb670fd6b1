SELECT make_timestamp(ts_s * 1000000)::DATE::VARCHAR AS day_utc, user_id, ad_id, count(*) AS click_count,
       count(*) - 20 AS excess_clicks, list(ts_s ORDER BY ts_s)[21] AS blocked_from_s
FROM promo_events
WHERE behavior = 'click' AND user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
GROUP BY day_utc, user_id, ad_id
HAVING click_count > 20
