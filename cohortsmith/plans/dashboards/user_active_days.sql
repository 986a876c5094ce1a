-- uses: activity_log
SELECT user_id, active_day, first_day, strftime(first_day, '%Y-%m') AS cohort_month, age_days,
       [bound FOR bound IN [0, 3, 7, 14, 30, 90, 180] IF bound >= age_days][1] AS horizon
FROM (
    SELECT *, min(active_day) OVER (PARTITION BY user_id) AS first_day,
           (active_day - first_day)::INT AS age_days
    FROM (SELECT DISTINCT user_id, created_at::DATE AS active_day FROM activity_log)
    WHERE user_id IS NOT NULL AND active_day IS NOT NULL
)
