WITH visits AS (
    SELECT DISTINCT user_id, day FROM ${timed_views} WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT user_id, min(day) AS cohort, count(*) OVER (PARTITION BY min(day)) AS cohort_size FROM visits GROUP BY user_id
)
SELECT cohort::VARCHAR AS cohort_day, (day - cohort)::INT AS days_later, count(*) AS visitors, cohort_size,
       count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (user_id)
GROUP BY cohort, day, cohort_size
