SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT (
        SELECT 'accounts_user' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM accounts_user
        UNION ALL BY NAME
        SELECT 'accounts_attendance' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM accounts_attendance
        UNION ALL BY NAME
        SELECT 'accounts_blockrecord' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM accounts_blockrecord
        UNION ALL BY NAME
        SELECT 'accounts_friendrequest' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM accounts_friendrequest
        UNION ALL BY NAME
        SELECT 'accounts_paymenthistory' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM accounts_paymenthistory
        UNION ALL BY NAME
        SELECT 'accounts_pointhistory' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM accounts_pointhistory
        UNION ALL BY NAME
        SELECT 'accounts_timelinereport' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM accounts_timelinereport
        UNION ALL BY NAME
        SELECT 'accounts_userquestionrecord' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM accounts_userquestionrecord
        UNION ALL BY NAME
        SELECT 'polls_questionreport' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM polls_questionreport
        UNION ALL BY NAME
        SELECT 'polls_questionset' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM polls_questionset
        UNION ALL BY NAME
        SELECT 'polls_usercandidate' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM polls_usercandidate
    )
    ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
