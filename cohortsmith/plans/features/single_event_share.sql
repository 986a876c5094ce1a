-- uses: study_log
SELECT count(*) AS total_users, count(*) FILTER (entries = 1) AS single_event_users,
       100 * single_event_users / nullif(total_users, 0) AS single_event_percent
FROM (SELECT count(*) AS entries FROM study_log GROUP BY user_id)
