SELECT end_s * 1000 AS window_end_ms, row_number() OVER (PARTITION BY end_s ORDER BY count(*) DESC, url)::INT AS rank,
       url, count(*) AS view_count
FROM ${sliding_requests}
WHERE latest_before_s IS NULL OR latest_before_s < end_s + 61
GROUP BY end_s, url
QUALIFY rank <= 5
