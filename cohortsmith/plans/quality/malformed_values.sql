-- uses: id_lists, attendance_lists, payment_amounts
SELECT DISTINCT table_name, id, column_name,
       CASE WHEN raw_value IS NULL THEN 'missing' ELSE fault END AS problem, raw_value
FROM (
    SELECT *, CASE WHEN raw_value NOT IN (SELECT text FROM id_lists) THEN 'bad_list' END AS fault
    FROM (
        SELECT 'accounts_user', id, 'friend_id_list', friend_id_list FROM accounts_user
        UNION ALL
        SELECT 'accounts_user', id, 'block_user_id_list', block_user_id_list FROM accounts_user
        UNION ALL
        SELECT 'polls_questionset', id, 'question_piece_id_list', question_piece_id_list
        FROM polls_questionset
    ) AS lists (table_name, id, column_name, raw_value)
    UNION ALL
    SELECT 'accounts_attendance', id, 'attendance_date_list', attendance_date_list,
           CASE WHEN items IS NULL THEN 'bad_list' WHEN len(days) < len(items) THEN 'bad_date' END
    FROM attendance_lists
    UNION ALL
    SELECT 'accounts_paymenthistory', id, 'productid', productid,
           CASE WHEN amount IS NULL THEN 'no_amount' END
    FROM payment_amounts
)
WHERE problem IS NOT NULL
