SELECT seq, end_s * 1000 AS window_end_ms, url, row_number() OVER (PARTITION BY end_s, url ORDER BY seq) AS view_count
FROM ${sliding_requests}
QUALIFY latest_before_s > end_s AND latest_before_s < end_s + 61
