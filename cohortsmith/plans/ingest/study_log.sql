-- The activity of known users as the segmentation study counts it.
-- uses: attendance_lists
SELECT * FROM (
    SELECT id AS user_id, created_at FROM accounts_user WHERE gender IS NOT NULL
    UNION ALL SELECT send_user_id, created_at FROM accounts_friendrequest
    UNION ALL SELECT user_id, created_at FROM accounts_blockrecord
    UNION ALL SELECT user_id, created_at FROM accounts_paymenthistory
    UNION ALL SELECT user_id, created_at FROM accounts_pointhistory
    UNION ALL SELECT user_id, created_at FROM accounts_timelinereport
    UNION ALL SELECT user_id, created_at FROM accounts_userquestionrecord
    UNION ALL
    SELECT user_id, unnest(CASE WHEN len(days) > 0 THEN days ELSE [NULL] END)::TIMESTAMP
    FROM attendance_lists WHERE attendance_date_list IS NOT NULL
)
WHERE user_id IS NOT NULL
