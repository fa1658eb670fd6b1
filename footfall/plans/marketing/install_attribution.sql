SELECT i.seq, i.user_id, c.seq AS click_seq, c.channel, c.ad_id, i.ts_s - c.ts_s AS delay_s
FROM promo_events i
LEFT JOIN promo_events c ON c.behavior = 'click' AND c.user_id = i.user_id AND c.ts_s BETWEEN i.ts_s - 86400 AND i.ts_s
WHERE i.behavior = 'install'
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY c.ts_s DESC, c.seq DESC) = 1
