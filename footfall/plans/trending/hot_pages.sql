WITH counts AS (
    SELECT (ts_s // 600 + 1) * 600000 AS window_end_ms, page, count(*) AS view_count, count(DISTINCT ip) AS addresses
    FROM ${page_requests}
    WHERE method = 'GET'
    GROUP BY ALL
)
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, page)::INT AS rank,
       page, view_count, addresses
FROM counts
QUALIFY rank <= 5
