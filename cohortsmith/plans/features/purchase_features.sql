-- uses: payment_amounts
SELECT user_id, coalesce(sum(amount), 0)::BIGINT AS point_sum, count(amount) AS purchase_count
FROM (SELECT DISTINCT user_id, amount, shop, created_at FROM payment_amounts)
WHERE user_id IS NOT NULL
GROUP BY user_id
