SELECT (floor(ts_s / 300)::BIGINT + step) * 300000 AS window_end_ms, coalesce(channel, '(unknown)') AS channel,
       behavior, count(*) AS events
FROM (SELECT *, unnest(range(1, 13)) AS step FROM promo_events)
WHERE ts_s IS NOT NULL AND behavior IN ('click', 'download', 'install', 'uninstall')
GROUP BY ALL
