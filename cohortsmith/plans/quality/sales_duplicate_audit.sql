-- uses: pack_payments
SELECT created_at::DATE AS date,
       sum(copies)::BIGINT AS reported_payments,
       sum(copies * amount)::BIGINT AS reported_revenue,
       count(*) AS distinct_payments,
       sum(amount)::BIGINT AS distinct_revenue,
       100 * (reported_revenue - distinct_revenue) / distinct_revenue AS overcount_percent
FROM (SELECT * EXCLUDE (id), count(*) AS copies FROM pack_payments GROUP BY ALL)
GROUP BY 1
