-- uses: attendance_days, clean_friend_requests
SELECT 'accounts_user' AS source, id AS user_id, created_at
FROM accounts_user WHERE gender IS NOT NULL
UNION ALL
SELECT 'accounts_attendance', user_id, created_at FROM attendance_days
UNION ALL
SELECT 'accounts_blockrecord', user_id, created_at FROM accounts_blockrecord
UNION ALL
SELECT 'accounts_friendrequest', user_id, created_at FROM clean_friend_requests
UNION ALL
SELECT 'accounts_paymenthistory', user_id, created_at
FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_paymenthistory)
UNION ALL
SELECT 'accounts_pointhistory', user_id, created_at
FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_pointhistory)
UNION ALL
SELECT 'accounts_timelinereport', user_id, created_at
FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_timelinereport)
UNION ALL
SELECT 'accounts_userquestionrecord', user_id, created_at
FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_userquestionrecord)
UNION ALL
SELECT 'polls_questionreport', user_id, created_at
FROM (SELECT DISTINCT * EXCLUDE (id) FROM polls_questionreport)
