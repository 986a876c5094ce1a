-- uses: attendance_lists
SELECT user_id, unnest(days)::TIMESTAMP AS created_at
FROM attendance_lists
WHERE user_id IS NOT NULL
