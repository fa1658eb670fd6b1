WITH events AS (SELECT * FROM behavior_events), marked AS (
    SELECT *, lag(window_end_ms) OVER in_time IS DISTINCT FROM window_end_ms - 300000 AS enters
    FROM ${item_ranking}
    WINDOW in_time AS (PARTITION BY item_id ORDER BY window_end_ms)
)
SELECT item_id, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms, count(*) AS windows,
       min(rank) AS best_rank, max(view_count) AS peak_views
FROM (SELECT *, count_if(enters) OVER (PARTITION BY item_id ORDER BY window_end_ms) AS streak FROM marked)
GROUP BY item_id, streak
