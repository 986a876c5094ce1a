SELECT table_name, column_name, count(value) AS value_count,
       count(*) FILTER (present AND value IS NULL) AS null_count,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
       CASE WHEN min(value) < max(value) THEN avg(gap ^ 3) / avg(gap ^ 2) ^ 1.5 END AS skewness
FROM (VALUES ('accounts_user', 'report_count'), ('accounts_user', 'pending_chat'),
             ('accounts_user', 'pending_votes'), ('accounts_pointhistory', 'delta_point'),
             ('accounts_userquestionrecord', 'opened_times')) AS profiled (table_name, column_name)
LEFT JOIN (
    SELECT *, true AS present, value - avg(value) OVER (PARTITION BY column_name) AS gap
    FROM (SELECT 'report_count' AS column_name, report_count::DOUBLE AS value FROM accounts_user
          UNION ALL SELECT 'pending_chat', pending_chat FROM accounts_user
          UNION ALL SELECT 'pending_votes', pending_votes FROM accounts_user
          UNION ALL SELECT 'delta_point', delta_point FROM accounts_pointhistory
          UNION ALL SELECT 'opened_times', opened_times FROM accounts_userquestionrecord)
) USING (column_name)
GROUP BY table_name, column_name
