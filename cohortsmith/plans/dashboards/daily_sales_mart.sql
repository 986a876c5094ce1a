-- uses: pack_payments
SELECT created_at::DATE AS date, sum(amount)::BIGINT AS daily_revenue,
       count(*) FILTER (amount = 777) AS heart_777,
       count(*) FILTER (amount = 200) AS heart_200,
       count(*) FILTER (amount = 4000) AS heart_4000,
       count(*) FILTER (amount = 1000) AS heart_1000
FROM pack_payments
GROUP BY 1
