SELECT table_name, user_id, count(*) AS row_count, min(created_at) AS first_time
FROM (
    SELECT 'accounts_user', id, created_at FROM accounts_user
    UNION ALL
    SELECT 'accounts_blockrecord', user_id, created_at FROM accounts_blockrecord
    UNION ALL
    SELECT 'accounts_friendrequest', send_user_id, created_at FROM accounts_friendrequest
    UNION ALL
    SELECT 'accounts_paymenthistory', user_id, created_at FROM accounts_paymenthistory
    UNION ALL
    SELECT 'accounts_pointhistory', user_id, created_at FROM accounts_pointhistory
    UNION ALL
    SELECT 'accounts_timelinereport', user_id, created_at FROM accounts_timelinereport
    UNION ALL
    SELECT 'accounts_userquestionrecord', user_id, created_at FROM accounts_userquestionrecord
    UNION ALL
    SELECT 'polls_questionreport', user_id, created_at FROM polls_questionreport
    UNION ALL
    SELECT 'polls_questionset', user_id, created_at FROM polls_questionset
    UNION ALL
    SELECT 'polls_usercandidate', user_id, created_at FROM polls_usercandidate
) AS stacked (table_name, user_id, created_at)
WHERE user_id IS NOT NULL
GROUP BY table_name, user_id
HAVING count(*) FILTER (created_at < '2023-05-01') = 0
