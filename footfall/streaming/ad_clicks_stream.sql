SELECT (floor(ts_s / 3600)::BIGINT + 1) * 3600000 AS window_end_ms, page_url, ad_id,
       count(*) FILTER (behavior = 'show') AS show_count, count(*) FILTER (behavior = 'click') AS click_count,
       click_count / nullif(show_count, 0) AS click_rate
FROM promo_events
WHERE behavior IN ('show', 'click') AND page_url IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
GROUP BY window_end_ms, page_url, ad_id
