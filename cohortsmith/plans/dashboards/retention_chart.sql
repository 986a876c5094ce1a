-- uses: retention_counts
SELECT cohort_month, max(cohort_size) AS volumn,
       max(rate) FILTER (horizon = 3) AS "3days",
       max(rate) FILTER (horizon = 7) AS "7days",
       max(rate) FILTER (horizon = 14) AS "14days",
       max(rate) FILTER (horizon = 30) AS "30days",
       max(rate) FILTER (horizon = 90) AS "90days",
       max(rate) FILTER (horizon = 180) AS "180days"
FROM (SELECT *, round_even(users / cohort_size * 100 * 100, 0) / 100 AS rate FROM retention_counts)
GROUP BY cohort_month
