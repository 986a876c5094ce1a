-- uses: new_user_log
SELECT *, row_number() OVER (ORDER BY total_using_days DESC, user_id) AS place
FROM (
    SELECT user_id, count(DISTINCT created_at::DATE) AS total_using_days
    FROM new_user_log GROUP BY user_id
)
