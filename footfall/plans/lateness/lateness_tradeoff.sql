WITH missed AS (
    SELECT allowed_s, seq, count(*) FILTER (latest_before_s >= end_s + 1 + allowed_s) AS windows
    FROM (SELECT *, unnest([0, 10, 30, 60, 120, 300, 900, 3600]) AS allowed_s FROM ${sliding_requests})
    GROUP BY ALL
)
SELECT allowed_s, count(*) FILTER (windows > 0) AS requests_affected, count(*) FILTER (windows = 120) AS requests_lost,
       avg(windows) / 120 AS share_of_counts_lost
FROM missed
GROUP BY allowed_s
