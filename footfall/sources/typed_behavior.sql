-- The valid behaviour lines of an enclosing `lines (seq, line)`, typed.
WITH split AS (
    SELECT seq, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR field IN string_split(line, ',')] AS f
    FROM lines
), numbers AS (
    SELECT seq, f[4] AS behavior, [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN field END FOR field IN f] AS n
    FROM split
), typed AS (
    SELECT seq, TRY_CAST(n[1] AS BIGINT) AS user_id, TRY_CAST(n[2] AS BIGINT) AS item_id,
           TRY_CAST(n[3] AS INTEGER) AS category_id, behavior, TRY_CAST(n[5] AS BIGINT) AS ts_s
    FROM numbers
)
SELECT * FROM typed
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts_s BETWEEN 0 AND 253402300799
