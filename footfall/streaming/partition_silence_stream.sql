WITH signs AS (
    SELECT DISTINCT topic, partition_no, floor(epoch_us(appended_at)::DECIMAL(30, 0) * 0.001)::BIGINT AS at_ms
    FROM behavior_topic
)
SELECT topic, partition_no, at_ms AS silent_from_ms,
       lead(at_ms) OVER (PARTITION BY topic, partition_no ORDER BY at_ms) AS resumed_at_ms,
       coalesce(resumed_at_ms, max(at_ms) OVER ()) - at_ms AS silent_ms
FROM signs
QUALIFY silent_ms > 60000
