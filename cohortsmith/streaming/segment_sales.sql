-- uses: pack_payments
SELECT date_trunc('month', created_at)::DATE AS month_start, ptf_segment AS segment,
       count(*) AS payments, sum(amount)::BIGINT AS revenue, count(DISTINCT user_id) AS buyers
FROM (SELECT DISTINCT * EXCLUDE (id) FROM pack_payments)
LEFT JOIN user_segments USING (user_id)
GROUP BY 1, 2
