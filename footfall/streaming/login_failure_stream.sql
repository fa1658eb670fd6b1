WITH attempts AS (
    SELECT * FROM ${login_attempts} QUALIFY ts_s = max(ts_s) OVER (PARTITION BY user_id ORDER BY seq)
)
SELECT seq, user_id, ts_s, min(ts_s) OVER this_run AS start_s, row_number() OVER this_run AS failures
FROM ${numbered_failures}
WINDOW this_run AS (PARTITION BY user_id, run ORDER BY seq)
QUALIFY failures >= 3
