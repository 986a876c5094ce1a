-- uses: study_log
SELECT * FROM study_log
WHERE user_id NOT IN (SELECT user_id FROM study_log WHERE created_at < '2023-05-01')
