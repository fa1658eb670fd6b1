-- The failures of an enclosing `attempts`, with the number of their run.
WITH marked AS (
    SELECT *, (lag(outcome) OVER account = 'fail' AND ts_s - lag(ts_s) OVER account <= 10) IS NOT TRUE AS opens
    FROM attempts
    WINDOW account AS (PARTITION BY user_id ORDER BY ts_s, seq)
)
SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS run FROM marked WHERE outcome = 'fail'
