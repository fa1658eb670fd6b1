WITH steps AS (
    SELECT channel, behavior FROM promo_events WHERE behavior IN ('show', 'click')
    UNION ALL
    SELECT channel, 'install' FROM ${install_attribution} WHERE click_seq IS NOT NULL
)
SELECT coalesce(channel, '(unknown)') AS channel, count(*) FILTER (behavior = 'show') AS shows,
       count(*) FILTER (behavior = 'click') AS clicks, count(*) FILTER (behavior = 'install') AS installs,
       clicks / nullif(shows, 0) AS click_rate, installs / nullif(clicks, 0) AS install_rate
FROM steps
GROUP BY 1
