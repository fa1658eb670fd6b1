-- The shard manifest without its checksum, for which DuckDB has no function.
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents
), placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 24 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT doc_id, size, 'bytes' AS law, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
       NULL::INTEGER AS grown_shard
FROM placed
