WITH counted AS (
    SELECT end_s, url, seq, coalesce(latest_before_s > end_s, false) AS is_late
    FROM ${sliding_requests}
    WHERE coalesce(latest_before_s < end_s + 61, true)
), moments AS (
    SELECT DISTINCT end_s, if(is_late, seq, NULL) AS cause_seq, if(is_late, url, NULL) AS cause_url FROM counted
), rankings AS (
    SELECT moments.*, url, count(*) AS view_count,
           row_number() OVER (PARTITION BY moments.end_s, cause_seq ORDER BY count(*) DESC, url)::INTEGER AS rank
    FROM moments JOIN counted ON counted.end_s = moments.end_s AND (NOT is_late OR seq <= cause_seq)
    GROUP BY moments.end_s, cause_seq, cause_url, url
    QUALIFY rank <= 5
), published AS (
    SELECT * FROM rankings QUALIFY cause_seq IS NULL OR bool_or(url = cause_url) OVER (PARTITION BY end_s, cause_seq)
)
SELECT end_s * 1000 AS window_end_ms,
       count(DISTINCT cause_seq) OVER (PARTITION BY end_s ORDER BY cause_seq NULLS FIRST) AS revision,
       rank, url, view_count, cause_seq
FROM published
