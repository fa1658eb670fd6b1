WITH steps AS (
    SELECT page, lead(ts_s) OVER visits - ts_s AS stay_s,
           coalesce(ts_s - lag(ts_s) OVER visits > 1800, true) AS enters, coalesce(stay_s > 1800, true) AS leaves
    FROM ${page_requests}
    WINDOW visits AS (PARTITION BY ip ORDER BY ts_s, seq)
)
SELECT page, count(*) AS view_count, count(*) FILTER (enters) AS entrances, count(*) FILTER (leaves) AS exits,
       count(*) FILTER (enters AND leaves) AS bounces, bounces / nullif(entrances, 0) AS bounce_rate,
       avg(stay_s) FILTER (NOT leaves) AS mean_stay_s
FROM steps
GROUP BY page
