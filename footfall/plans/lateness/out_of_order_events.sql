WITH clocked AS (
    SELECT seq, ts_s, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_s
    FROM behavior_events
)
SELECT seq, ts_s, latest_s - ts_s AS lag_s,
       len([step FOR step IN range(1, 13) IF (floor(ts_s / 300) + step) * 300 <= latest_s])::INT AS closed_windows
FROM clocked
WHERE ts_s < latest_s
