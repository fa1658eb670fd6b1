-- The valid access log lines, typed.
WITH split AS (
    SELECT seq, [regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                 FOR token IN string_split(rtrim(line, ' '), ' ')] AS t
    FROM access_lines
), typed AS (
    SELECT seq, t[1] AS ip, t[2] AS user_id, epoch(try_strptime(t[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS ts_s,
           t[6] AS method, t[7] AS url
    FROM split
    WHERE len(t) >= 7 AND regexp_full_match(t[4], '\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT * FROM typed WHERE ts_s >= 0
