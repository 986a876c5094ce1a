-- uses: user_active_days
SELECT grain, date_trunc(grain, active_day)::DATE AS period_start,
       count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM user_active_days)
GROUP BY 1, 2
