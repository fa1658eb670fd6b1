-- The valid values of the behaviour topic, typed. A behaviour keeps its bytes beyond ASCII as \xNN here, because
-- DuckDB's decoder would swallow a comma that follows a broken byte sequence.
WITH lines AS (
    SELECT msg_offset AS seq, regexp_replace(msg_value::VARCHAR, '\\x[01][0-9A-F]', ' ', 'g') AS line
    FROM behavior_topic
    WHERE topic = 'behavior'
)
SELECT * FROM ${typed_behavior}
