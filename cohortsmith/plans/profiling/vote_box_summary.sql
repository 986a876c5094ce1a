-- uses: vote_totals, vote_activity
WITH totals AS (
    SELECT 'all' AS stage, total_votes_count AS value FROM vote_totals
    UNION ALL SELECT 'kept', total_votes_count FROM vote_activity
), fenced AS (
    SELECT *, value BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM totals
    JOIN (SELECT stage, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM totals GROUP BY stage)
    USING (stage)
)
SELECT stage, count(value) AS users, max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
       min(value) FILTER (inside) AS lower_whisker, max(value) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers, max(value) AS max_value
FROM (VALUES ('all'), ('kept')) AS stages (stage)
LEFT JOIN fenced USING (stage)
GROUP BY stage
