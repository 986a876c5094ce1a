-- uses: retention_counts
SELECT cohort_month, horizon, users FROM retention_counts
