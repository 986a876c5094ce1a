SELECT table_name, row_count, row_count - distinct_rows AS exact_repeats,
       row_count - distinct_contents AS repeats_ignoring_id
FROM (
    SELECT 'accounts_user', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_user))
    FROM accounts_user AS whole_row
    UNION ALL
    SELECT 'accounts_attendance', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_attendance))
    FROM accounts_attendance AS whole_row
    UNION ALL
    SELECT 'accounts_blockrecord', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_blockrecord))
    FROM accounts_blockrecord AS whole_row
    UNION ALL
    SELECT 'accounts_friendrequest', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_friendrequest))
    FROM accounts_friendrequest AS whole_row
    UNION ALL
    SELECT 'accounts_paymenthistory', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_paymenthistory))
    FROM accounts_paymenthistory AS whole_row
    UNION ALL
    SELECT 'accounts_pointhistory', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_pointhistory))
    FROM accounts_pointhistory AS whole_row
    UNION ALL
    SELECT 'accounts_timelinereport', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_timelinereport))
    FROM accounts_timelinereport AS whole_row
    UNION ALL
    SELECT 'accounts_userquestionrecord', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM accounts_userquestionrecord))
    FROM accounts_userquestionrecord AS whole_row
    UNION ALL
    SELECT 'polls_questionreport', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM polls_questionreport))
    FROM polls_questionreport AS whole_row
    UNION ALL
    SELECT 'polls_questionset', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM polls_questionset))
    FROM polls_questionset AS whole_row
    UNION ALL
    SELECT 'polls_usercandidate', count(*), count(DISTINCT whole_row),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM polls_usercandidate))
    FROM polls_usercandidate AS whole_row
) AS counted (table_name, row_count, distinct_rows, distinct_contents)
