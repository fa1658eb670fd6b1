WITH counts AS (
    SELECT hour_end_ms AS window_end_ms, count(*) AS pv FROM ${timed_views} GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(window_end_ms), max(window_end_ms), 3600000)) AS window_end_ms FROM counts
), filled AS (
    SELECT window_end_ms, coalesce(pv, 0) AS pv FROM hours LEFT JOIN counts USING (window_end_ms)
)
SELECT window_end_ms, pv, median(pv) OVER (PARTITION BY hour(make_timestamp(window_end_ms * 1000))) AS usual_pv,
       CASE WHEN pv > 2 * usual_pv THEN 'spike' WHEN pv < usual_pv / 2 THEN 'drop' ELSE 'normal' END AS status
FROM filled
