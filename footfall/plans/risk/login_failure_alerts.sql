WITH attempts AS ${login_attempts}
SELECT user_id, first(seq ORDER BY ts_s, seq) AS first_seq, min(ts_s) AS start_s, max(ts_s) AS end_s,
       count(*) AS failures, count(DISTINCT ip) AS addresses
FROM ${numbered_failures}
GROUP BY user_id, run
HAVING failures >= 3
