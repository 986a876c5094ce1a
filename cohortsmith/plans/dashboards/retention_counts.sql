-- uses: user_active_days
SELECT *, first(users) OVER (PARTITION BY cohort_month ORDER BY horizon) AS cohort_size,
       100 * users / cohort_size AS retention_percent
FROM (
    SELECT cohort_month, horizon, count(DISTINCT user_id) AS users
    FROM user_active_days WHERE horizon IS NOT NULL GROUP BY ALL
)
