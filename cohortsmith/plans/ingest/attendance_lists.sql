-- Attendance rows with their parsed items (null if malformed) and the real dates among them.
SELECT *,
       [try_cast(item AS DATE) FOR item IN items
        IF regexp_full_match(item, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND year(try_cast(item AS DATE)) > 0] AS days
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(quoted, '\s*\[\s*("[^"]*"\s*(,\s*"[^"]*"\s*)*)?\]\s*')
                THEN regexp_extract_all(quoted, '"([^"]*)"', 1) END AS items
    FROM (SELECT *, replace(attendance_date_list, chr(39), '"') AS quoted FROM accounts_attendance)
)
