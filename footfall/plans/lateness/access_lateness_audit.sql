SELECT end_s * 1000 AS window_end_ms,
       count(*) FILTER (latest_before_s IS NULL OR latest_before_s <= end_s) AS on_time,
       count(*) FILTER (latest_before_s > end_s AND latest_before_s < end_s + 61) AS late_counted,
       count(*) FILTER (latest_before_s >= end_s + 61) AS dropped
FROM ${sliding_requests}
GROUP BY end_s
