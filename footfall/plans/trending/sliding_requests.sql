-- Each valid request, once for each of its 120 windows, with the greatest time that arrived before it.
SELECT seq, url, ts_s, latest_before_s, (ts_s // 5 + unnest(range(1, 121))) * 5 AS end_s
FROM (
    SELECT *, max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before_s
    FROM ${valid_requests}
)
