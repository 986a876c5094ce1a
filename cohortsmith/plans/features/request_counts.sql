SELECT send_user_id AS user_id, count(*) AS request_count, count(created_at) AS timed_request_count
FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_friendrequest)
WHERE send_user_id IS NOT NULL
GROUP BY send_user_id
