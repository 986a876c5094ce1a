SELECT user_id, delta_point, created_at, count(*) AS copies
FROM accounts_pointhistory
GROUP BY ALL
