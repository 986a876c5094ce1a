SELECT DISTINCT send_user_id AS user_id, receive_user_id, request_status, created_at, updated_at
FROM accounts_friendrequest
WHERE COLUMNS(*) IS NOT NULL
