WITH hourly AS (
    SELECT hour_end_ms, item_id, count(*) AS views FROM ${timed_views} WHERE item_id IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT this.hour_end_ms AS window_end_ms, this.item_id, this.views AS view_count,
           coalesce(previous.views, 0) AS previous_count, view_count - previous_count AS gain
    FROM hourly this
    LEFT JOIN hourly previous ON previous.item_id = this.item_id AND previous.hour_end_ms = this.hour_end_ms - 3600000
)
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id)::INT AS rank,
       item_id, view_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 3
