-- The profiles of new users.
SELECT * FROM accounts_user
WHERE gender IS NOT NULL AND (created_at IS NULL OR created_at >= '2023-05-01')
