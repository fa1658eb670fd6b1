-- The valid registration lines, typed.
WITH typed AS (
    SELECT seq, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age
    FROM (SELECT seq, string_split(line, ',') AS f FROM member_lines)
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
)
SELECT * FROM typed WHERE id IS NOT NULL AND age IS NOT NULL
