WITH steps AS (
    SELECT lag(page) OVER visit AS from_page, page AS to_page, ts_s - lag(ts_s) OVER visit AS gap_s
    FROM ${page_requests}
    WINDOW visit AS (PARTITION BY ip ORDER BY ts_s, seq)
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps
WHERE gap_s <= 1800
GROUP BY from_page, to_page
