-- uses: active_user_marts, daily_sales_mart, retention_chart
SELECT table_name, count(period) AS row_count, min(period) AS first_period,
       max(period) AS last_period, coalesce(sum(figure), 0)::BIGINT AS total
FROM unnest(['dau', 'wau', 'mau', 'daily_heart_metrics', 'retention_chart']) AS names (table_name)
LEFT JOIN (
    SELECT grain[1] || 'au', period_start::VARCHAR, active_users FROM active_user_marts
    UNION ALL SELECT 'daily_heart_metrics', date::VARCHAR, daily_revenue FROM daily_sales_mart
    UNION ALL SELECT 'retention_chart', cohort_month, volumn FROM retention_chart
) AS published (table_name, period, figure) USING (table_name)
GROUP BY table_name
