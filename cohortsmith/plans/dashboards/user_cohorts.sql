-- uses: user_active_days
SELECT DISTINCT user_id, first_day, cohort_month FROM user_active_days
