-- uses: user_active_days
SELECT *, first(users) OVER (PARTITION BY segment, cohort_month ORDER BY horizon) AS cohort_size,
       100 * users / cohort_size AS retention_percent
FROM (
    SELECT behaviour_segment AS segment, cohort_month, horizon, count(DISTINCT user_id) AS users
    FROM user_active_days LEFT JOIN user_segments USING (user_id)
    WHERE horizon IS NOT NULL GROUP BY ALL
)
