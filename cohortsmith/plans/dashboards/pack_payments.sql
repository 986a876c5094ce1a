-- The payments that the sales dashboard counts.
-- uses: payment_amounts
SELECT * FROM payment_amounts
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  AND productid IN ('heart.777', 'heart.200', 'heart.4000', 'heart.1000')
